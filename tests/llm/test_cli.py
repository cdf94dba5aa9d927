import pytest

from tests.llm.samples import frame, generate_text
from tidewatch.llm import queries
from tidewatch.llm.cli import main
from tidewatch.llm.token_files import read_token_files
from tidewatch.llm.tokenizing import resolve_tokenizer_path


def test_commands_chain_and_do_not_overwrite_existing_output(spark, tmp_path):
    raw_path, deduped_path, packed_path, tokens_path = (
        str(tmp_path / name) for name in ("raw", "cut", "packed", "tokens")
    )
    frame(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))]).write.parquet(
        raw_path
    )
    tokenizer_args = [
        "--tokenizer",
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        "--end-id",
        "2",
    ]

    main(["cut-repeated-passages", raw_path, deduped_path, "--unit", "line"], spark)
    main(["pack", deduped_path, packed_path, *tokenizer_args], spark)
    main(["write-tokens", deduped_path, tokens_path, *tokenizer_args], spark)
    first, second = sorted(read_token_files(spark, tokens_path).collect())
    assert second.n_tokens == 1
    assert [row.ids for row in spark.read.parquet(packed_path).collect()] == [
        first.ids + second.ids
    ]
    with pytest.raises(Exception, match="already exists"):
        main(["fingerprint", raw_path, deduped_path], spark)
