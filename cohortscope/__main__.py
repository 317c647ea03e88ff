"""Command line for the batch and streaming jobs.

    python -m cohortscope clean-survey     --input /data/raw --output /data/survey/clean
    python -m cohortscope parse-uploads    --input /data/raw --output /data/survey/uploads
    python -m cohortscope merge-sources    --input /data/raw --output /data/survey/store
    python -m cohortscope upsert-grades    --input /data/raw --output /data/grades/store
    python -m cohortscope analysis-suite   --input /data/raw --output /data/survey/analyses
    python -m cohortscope model-table      --input /data/raw --output /data/models
    python -m cohortscope stream-survey    --input /data/incoming --output /data/survey/live --trigger "1 minute"

``--input`` is the folder holding ``<table>.parquet`` (for streaming jobs: the
folder new files arrive in).  Streaming jobs run until stopped when given a
``--trigger`` interval, otherwise they process what is available and stop.
"""

from __future__ import annotations

import argparse

from cohortscope.session import build_session
from cohortscope.sources import read_table


def _batch_jobs():
    from cohortscope.plans import analyses, grades, merge, modelling, survey_cleaning, uploads

    return {
        "clean-survey": lambda s, a: survey_cleaning.run_clean_survey_responses(s, a.input, a.output),
        "parse-uploads": lambda s, a: uploads.run_parse_survey_uploads(s, a.input, a.output),
        "merge-sources": lambda s, a: merge.upsert_survey_store(s, a.input, a.output, a.buckets),
        "upsert-grades": lambda s, a: _upsert_grades(s, a, grades),
        "analysis-suite": lambda s, a: analyses.survey_analysis_suite(
            s, read_table(s, a.input, "survey_responses"), a.output),
        "model-table": lambda s, a: modelling.run_survey_model_table(s, a.input, a.output),
    }


def _upsert_grades(spark, args, grades):
    records = read_table(spark, args.input, "grade_records")
    return grades.upsert_course_grades(records, args.output, args.buckets)


def _stream_jobs():
    from cohortscope.streaming import jobs

    return {
        "stream-survey": lambda s, a: jobs.run_survey_ingest(
            s, a.input, read_table(s, a.schools or a.input, "schools"), a.output, trigger=a.trigger,
            buckets=a.buckets),
        "stream-grades": lambda s, a: jobs.run_grade_upsert(s, a.input, a.output, trigger=a.trigger,
                                                            buckets=a.buckets),
        "stream-uploads": lambda s, a: jobs.run_upload_parsing(s, a.input, a.output, trigger=a.trigger,
                                                               buckets=a.buckets),
        "stream-alcohol-counts": lambda s, a: jobs.run_alcohol_counts(s, a.input, a.output, trigger=a.trigger),
        "stream-daily-counts": lambda s, a: jobs.run_daily_school_counts(s, a.input, a.output, trigger=a.trigger,
                                                                         buckets=a.buckets),
        "stream-forecast-accuracy": lambda s, a: jobs.run_forecast_accuracy(s, a.input, a.output,
                                                                            trigger=a.trigger, buckets=a.buckets),
    }


def main(argv=None) -> None:
    """Parse the command line, start a session and run one job."""
    batch, stream = _batch_jobs(), _stream_jobs()
    parser = argparse.ArgumentParser(prog="cohortscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(batch) + sorted(stream))
    parser.add_argument("--input", required=True, help="folder holding the input tables (or arriving files)")
    parser.add_argument("--output", required=True, help="folder for the job's tables and checkpoints")
    parser.add_argument("--schools", help="folder holding schools.parquet, when not the input folder")
    parser.add_argument("--trigger", help="streaming only: micro-batch interval, e.g. '1 minute'")
    parser.add_argument("--buckets", type=int, help="bucket count of a store the job creates")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"cohortscope-{args.job}")
    if args.job in batch:
        batch[args.job](spark, args)
        return
    query = stream[args.job](spark, args)
    if args.trigger:
        query.awaitTermination()


if __name__ == "__main__":
    main()
