from __future__ import annotations

from datetime import date

from reviewmill import __main__ as command_line
from reviewmill import jobs


def test_every_job_has_a_subcommand():
    parser = command_line.build_parser()
    for job_name in jobs.__all__:
        positional_args = (
            ["output", "SELECT 1"] if job_name == "query_warehouse" else ["input"]
        )
        assert parser.parse_args([job_name, *positional_args]).job == job_name
    assert "nightly_warehouse_run" in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    parser = command_line.build_parser()
    nightly_args = parser.parse_args(
        "nightly_warehouse_run in --first-day 2021-02-03 --year 2020".split()
    )
    assert (nightly_args.first_day, nightly_args.last_day, nightly_args.year) == (
        date(2021, 2, 3),
        None,
        2020,
    )
    corpus_args = parser.parse_args("topic_corpus in --no-stem".split())
    assert (corpus_args.stem, corpus_args.formalise) == (False, True)


def test_result_is_printed_and_saved(spark, tiny_dir, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["review_null_counts", tiny_dir, "--save-as", output_dir])
    assert "column_name" in capsys.readouterr().out
    assert spark.read.parquet(output_dir).count() == 23
