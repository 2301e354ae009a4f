"""Command-line entry points.

    python -m carepath.cli cohort --data-dir DIR --out PATH [--check-discharge-locations]
    python -m carepath.cli features --data-dir DIR --cohort PATH --gem PATH --out PATH
    python -m carepath.cli load --data-dir DIR --out-dir DIR
    python -m carepath.cli validate --data-dir DIR
    python -m carepath.cli quarantine --data-dir DIR --clean-out PATH --quarantine-out PATH
    python -m carepath.cli train-risk --data-dir DIR --model-dir DIR
    python -m carepath.cli score --data-dir DIR --model-dir DIR --out PATH
    python -m carepath.cli stream-labs --landing DIR --data-dir DIR --checkpoint DIR --result DIR
    python -m carepath.cli stream-cohort --admissions DIR --diagnoses DIR --checkpoint DIR --result DIR

``--master`` picks the Spark master for local runs; on a cluster, submit with spark-submit and
leave it out. Reports printed here are small (one row, ten rows, one row per table).
"""

from __future__ import annotations

import argparse
import sys


from carepath.operators import audits, cohort as cohort_ops, codes, features as feat
from carepath.operators import schema_checks
from carepath.session import get_session
from carepath.sources import MissingColumnsError, open_tables, read_parquet, write_parquet


def _cohort_inputs(t):
    return (t.table("admissions", cohort_ops.ADMISSION_COLUMNS),
            t.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"]))


def run_cohort(spark, args) -> int:
    t = open_tables(spark, args.data_dir)
    if args.check_discharge_locations:
        counts = cohort_ops.discharge_location_counts(t.table("admissions", ["discharge_location"]))
        for r in counts.collect():
            print(f"{r['discharge_location']!r:40} {r['n']}")
        return 0
    options = {"horizon_days": args.horizon_days, "keep_unknown_location": not args.strict_location,
               "next_from": args.next_from}
    write_parquet(cohort_ops.build_cohort(*_cohort_inputs(t), **options), args.out)
    cohort_ops.cohort_summary(read_parquet(spark, args.out)).show(truncate=False)
    return 0


def run_features(spark, args) -> int:
    t = open_tables(spark, args.data_dir, **({"gem": args.gem} if args.gem else {}))
    cohort_df = read_parquet(spark, args.cohort)
    translated = codes.translate_codes(t.table("diagnoses_icd", ["hadm_id", "icd_code", "icd_version"]),
                                       cohort_df, codes.crosswalk_best_match(t.gem))
    audit = codes.unmapped_code_audit(translated).first()
    if audit["unmapped_rows"]:
        print(f"WARNING: {audit['unmapped_rows']} of {audit['total_rows']} cohort diagnosis rows have no "
              f"version 10 code and are left out of the comorbidity flags", file=sys.stderr)
    table = feat.build_features(
        cohort_df, t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]),
        t.table("diagnoses_icd", ["hadm_id", "icd_code", "icd_version"]), t.patients,
        t.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"]),
        t.table("prescriptions", ["hadm_id", "drug"]), t.gem, t.comorbidity_map)
    write_parquet(table, args.out)
    feat.null_rate_profile(read_parquet(spark, args.out)).show(truncate=False)
    return 0


def run_load(spark, args) -> int:
    for r in schema_checks.load_hosp_tables(spark, args.data_dir, args.out_dir).collect():
        print(f"{r['table_name']:20} {r['rows']}")
    return 0


def run_validate(spark, args) -> int:
    report = schema_checks.source_schema_report(spark, args.data_dir)
    for r in report.collect():
        print(f"{r['table_name']:16} {r['column_name']:22} present={r['present']} "
              f"type_ok={r['type_ok']} nulls={r['null_count']}")
    try:
        schema_checks.validate_sources(spark, args.data_dir)
    except MissingColumnsError as exc:
        print(f"ERROR: {exc}", file=sys.stderr)
        return 2
    return 0


def run_quarantine(spark, args) -> int:
    clean, held = audits.split_admissions(open_tables(spark, args.data_dir).table(
        "admissions", list(schema_checks.FULL["admissions"])))
    write_parquet(clean, args.clean_out)
    write_parquet(held, args.quarantine_out)
    n_clean = read_parquet(spark, args.clean_out).count()
    n_held = read_parquet(spark, args.quarantine_out).count()
    print(f"Clean admissions: {n_clean}; quarantined: {n_held}")
    return 0


def run_train_risk(spark, args) -> int:
    from carepath.plans import modeling
    chosen = modeling.train_risk_model(spark, modeling.prepare(spark, args.data_dir), args.model_dir)
    print(f"Saved calibrated {chosen} model to {args.model_dir}")
    return 0


def run_score(spark, args) -> int:
    from carepath.plans import features as fp
    from carepath.plans import modeling
    feats = read_parquet(spark, args.features) if args.features else fp.build_features(spark, args.data_dir)
    risk = modeling.score_risk(spark, feats, args.model_dir, args.out)
    print(f"Scored {risk.count()} stays; risk table written to {args.out}")
    return 0


def run_stream_labs(spark, args) -> int:
    from carepath.plans.features import stays_of
    from carepath.session import scratch_path
    from carepath.streaming.last_labs import start_last_lab_stream
    if args.cohort:
        cohort_df = read_parquet(spark, args.cohort)
    else:
        path = scratch_path(spark, "lab-stream-cohort")
        cohort_df = read_parquet(spark, write_parquet(stays_of(spark, args.data_dir), path))
    q = start_last_lab_stream(spark, args.landing, cohort_df, args.checkpoint, args.result,
                              available_now=not args.continuous, state_partitions=args.state_partitions)
    q.awaitTermination()
    return 0


def run_stream_cohort(spark, args) -> int:
    from carepath.streaming.cohort_stream import start_cohort_stream
    q = start_cohort_stream(spark, args.admissions, args.diagnoses, args.checkpoint, args.result,
                            available_now=not args.continuous, state_partitions=args.state_partitions)
    q.awaitTermination()
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="carepath", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("cohort", help="build the labelled cohort and write it as Parquet")
    c.add_argument("--data-dir", required=True)
    c.add_argument("--out", default="data/interim/cohort.parquet")
    c.add_argument("--check-discharge-locations", action="store_true",
                   help="print stored discharge locations with counts instead of building the cohort")
    c.add_argument("--horizon-days", type=int, default=30)
    c.add_argument("--strict-location", action="store_true", help="also drop unknown discharge locations")
    c.add_argument("--next-from", choices=["eligible", "all"], default="eligible")
    c.set_defaults(fn=run_cohort)

    f = sub.add_parser("features", help="build the feature table from a written cohort")
    f.add_argument("--data-dir", required=True)
    f.add_argument("--cohort", default="data/interim/cohort.parquet")
    f.add_argument("--gem", default=None, help="crosswalk file (default: gem table of --data-dir)")
    f.add_argument("--out", default="data/interim/features.parquet")
    f.set_defaults(fn=run_features)

    ld = sub.add_parser("load", help="typed Parquet copies of the source tables")
    ld.add_argument("--data-dir", required=True)
    ld.add_argument("--out-dir", required=True)
    ld.set_defaults(fn=run_load)

    v = sub.add_parser("validate", help="check required columns, types and nulls")
    v.add_argument("--data-dir", required=True)
    v.set_defaults(fn=run_validate)

    q = sub.add_parser("quarantine", help="split admissions into clean and quarantined rows")
    q.add_argument("--data-dir", required=True)
    q.add_argument("--clean-out", required=True)
    q.add_argument("--quarantine-out", required=True)
    q.set_defaults(fn=run_quarantine)

    tr = sub.add_parser("train-risk", help="fit, choose and calibrate the readmission model")
    tr.add_argument("--data-dir", required=True)
    tr.add_argument("--model-dir", required=True)
    tr.set_defaults(fn=run_train_risk)

    sc = sub.add_parser("score", help="score cohort stays with a saved calibrated model")
    sc.add_argument("--data-dir", required=True)
    sc.add_argument("--features", default=None, help="written feature table (default: build it)")
    sc.add_argument("--model-dir", required=True)
    sc.add_argument("--out", required=True)
    sc.set_defaults(fn=run_score)

    sl = sub.add_parser("stream-labs", help="keep last lab values current from arriving lab files")
    sl.add_argument("--landing", required=True)
    sl.add_argument("--data-dir", required=True)
    sl.add_argument("--cohort", default=None)
    sl.add_argument("--checkpoint", required=True)
    sl.add_argument("--result", required=True)
    sl.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    sl.add_argument("--state-partitions", type=int, default=None,
                    help="parts of the aggregation state, fixed at the first start")
    sl.set_defaults(fn=run_stream_labs)

    scs = sub.add_parser("stream-cohort", help="keep the labelled cohort current from arriving files")
    scs.add_argument("--admissions", required=True)
    scs.add_argument("--diagnoses", required=True)
    scs.add_argument("--checkpoint", required=True)
    scs.add_argument("--result", required=True)
    scs.add_argument("--continuous", action="store_true")
    scs.add_argument("--state-partitions", type=int, default=None,
                     help="parts of the patients' state, fixed at the first start")
    scs.set_defaults(fn=run_stream_cohort)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = get_session(master=args.master)
    return args.fn(spark, args)


if __name__ == "__main__":
    sys.exit(main())
