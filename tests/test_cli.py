import pytest

from metatrail import cli
from tests.support import read_published_text


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_help_includes_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.discover_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job(spark, sample_source, tmp_path, capsys):
    options = ["--tables", "dim_branch", "nope", "--output", str(tmp_path)]
    cli.main(["ddl_export", sample_source, *options])
    assert read_published_text(spark, tmp_path / "statements").startswith(
        "CREATE TABLE dim_branch ("
    )
    stdout = capsys.readouterr().out
    assert "missing" in stdout
    assert f"statements\t{tmp_path}/statements/v000001" in stdout.splitlines()


def test_saves_result_before_scratch_cleanup(spark, sample_source, tmp_path):
    cli.main(["directory_full_path", sample_source, "--save", str(tmp_path / "result")])
    directories_df = spark.read.parquet(f"{sample_source}/r_directory.parquet")
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() == directories_df.count()
    )
