"""The command-line runner lists every job that takes a session and a folder."""


def test_cli_runs_a_job(spark, sf001, capsys):
    from planprep.__main__ import main
    assert main(["issue_severity", sf001, "--show", "1"]) == 0
    assert "TOTAL_ISSUES" in capsys.readouterr().out
