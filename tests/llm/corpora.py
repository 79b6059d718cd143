"""Small test corpora and helpers. All texts are synthetic."""

import random

SCHEMA = "doc_id long, text string"

AWKWARD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Leading, trailing.  and   inner\t\twhite\r\nspace \n",
    "It's we're I'LL they've 'tis 'r 'rx 'l 'lle ''s  's\n'd don't'",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE}  em\x85 next\N{IDEOGRAPHIC SPACE} wide\x1c sep",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x É ß İ ΟΔΟΣ. ﬁ ² ½ ٣ 12345",
    "日本語のテキスト、句読点。 emoji 👩‍👩‍👧 \U00020000 \U0010fffd \N{LOWER ONE EIGHTH BLOCK}",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext|>  <|ENDOFTEXT|> <|endof",
    "<|endoftext|>",
    "nul\0byte \0 \0\0.",
    "=" * 700 + "a" * 900 + " " * 300 + "\n" * 70 + "x",
]


def generate_random_texts(count, seed, max_fragments=40):
    """Generate random texts from fragments that tokenizers treat specially."""
    rng = random.Random(seed)
    fragments = [*"aelrstvA09.,!'' \n\t\xa0é日́ ", "  ", " the", "ing", "<|endoftext|>"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def generate_random_words(rng, num_words, vocabulary=10**6):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def add_conflicting_columns(df, *column_names):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in (*column_names, "row", "a.b"))
    )


def by_id(row):
    return (row[0] is None, row[0] or 0, repr(tuple(row)))


def sort_rows_by_id(rows):
    return sorted(map(tuple, rows), key=by_id)
