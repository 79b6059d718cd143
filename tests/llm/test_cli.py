import pytest
from pyspark.errors import AnalysisException

from gapwright.llm import cli
from gapwright.llm.token_files import read_token_files
from tests.llm.corpora import create_documents_df, sort_rows_by_id


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a command on two short documents and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_path = str(tmp_path / "documents")
    output_path = str(tmp_path / "result")
    create_documents_df(spark, [(1, "a b c"), (2, None)]).coalesce(1).write.parquet(
        input_path
    )

    def run_command(*arguments):
        cli.main([*arguments, "--input", input_path, "--output", output_path])
        return output_path

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_help_includes_command_summary(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.COMMANDS[name].__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [["token_counts"], ["simhash", "--window", "3"]])
def test_rejects_missing_and_unrecognized_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments, "--input", "in", "--output", "out"])


def test_applies_options_and_does_not_overwrite_output(spark, run):
    result_df = spark.read.parquet(run("fingerprints", "--shingle-words", "2"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprints")
    assert sort_rows_by_id(result_df.select("doc_id", "n_shingles").collect()) == [
        (1, 2),
        (2, 0),
    ]


def test_token_files_command_writes_token_file_format(spark, run, byte_tokenizer):
    output_path = run(
        "token_files", "--tokenizer-path", byte_tokenizer, "--end-id", "1"
    )
    index_df = read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens"
    )
    assert sort_rows_by_id(index_df.collect()) == [(1, 0, 4), (2, 4, 1)]
