import contextlib
import io

from answerscope import cli


def test_cli_lists_jobs():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in out.getvalue().splitlines() if line.strip()}
    assert {"tag_trend", "user_location_geo", "stream_question_tags_year"} <= names


def test_cli_runs_a_job(spark, small):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert cli.main(["run", "tag_trend", small, "--param", "tag=java", "--show", "3"]) == 0
    assert "questions" in out.getvalue() and "year" in out.getvalue()
