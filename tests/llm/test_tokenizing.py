import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gapwright.llm.token_counts import count_tokens
from gapwright.llm.tokenizing import CachedEncoder, cached_encoder, read_definition
from tests.llm.corpora import AWKWARD_TEXTS, create_documents_df, generate_random_texts


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_fragment_encoding_matches_full_text_encoding(request, name, cache_bytes):
    path = request.getfixturevalue(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = CachedEncoder(read_definition(path), cache_bytes)
    unicode_texts = [
        f"a{c}  b{c}. {c}{c}s{c}\n\nx{c}\ny" for c in map(chr, range(1, 0x3100))
    ]
    for texts in (
        AWKWARD_TEXTS,
        generate_random_texts(2000, 1),
        unicode_texts,
        generate_random_texts(2000, 2),
        [],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]] == [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]


def join_words(tokenizer):
    tokenizer.pre_tokenizer = None


def add_a_prefix_space(tokenizer):
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)


def strip_texts(tokenizer):
    tokenizer.normalizer = normalizers.Strip()


def reserve_two_words(tokenizer):
    tokenizer.add_special_tokens(["ing the"])


def reserve_a_syllable(tokenizer):
    tokenizer.add_special_tokens(["ing"])


@pytest.mark.parametrize(
    "alter",
    [
        join_words,
        add_a_prefix_space,
        strip_texts,
        reserve_two_words,
        reserve_a_syllable,
    ],
)
def test_nonstandard_tokenizers_support_full_text_encoding_but_not_counting(
    spark, byte_tokenizer, tmp_path, alter
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    path = str(tmp_path / "altered.json")
    alter(tokenizer)
    tokenizer.save(path)
    for texts in (AWKWARD_TEXTS + generate_random_texts(300, 4), []):
        ids, offsets = cached_encoder(read_definition(path)).encode(
            pa.array(texts, pa.string()), 1
        )
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]] == [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), path)


def test_rejects_tokenizer_with_dropout(byte_tokenizer, tmp_path):
    definition = json.loads(Path(byte_tokenizer).read_text())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not supported"):
        read_definition(str(tmp_path / "random.json"))
