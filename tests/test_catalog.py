from quarry.__main__ import main
from quarry.catalog import jobs


def test_job_registry_names_the_analyses():
    names = jobs()
    for name in ("monthly_signups", "house_report", "arena_wins_losses", "weekday_discount",
                 "spam_posts_stream", "country_report"):
        assert callable(names[name])


def test_command_line_runs_a_job(spark, sf001, scratch, capsys):
    main(["--list"])
    assert "duplicate_targets" in capsys.readouterr().out.split()
    out = f"{scratch}/cli-monthly-signups"
    main(["monthly_signups", sf001, out])
    assert spark.read.parquet(out).count() > 0
