from pathlib import Path

import pytest

from tillworks import cli
from tillworks.llm.__main__ import JOBS
from tillworks.llm.token_files import TokenShard


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"], JOBS)
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_export_token_files_respects_sequence_length(corpus, target):
    cli.main(["export_token_files", corpus, target, "--sequence-length", "128"], JOBS)
    first_shard_path = min(Path(target).glob("*.tokens.arrows"))
    ids, _ = TokenShard(str(first_shard_path).removesuffix(".tokens.arrows"))[0]
    assert len(ids) == 128
