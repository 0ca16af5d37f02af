"""Command line: run one audit over a tables folder and store its result.

    python -m kg_audit list
    python -m kg_audit run taxon_present_combinations --tables /data/graph --out /data/reports/combos

The result is written as Parquet (or tab-separated text with ``--format tsv``)
to ``--out``, replacing what was there.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kg_audit.plans import cards, commons, feeds, languages, search, seeds, statements, taxon, terms
from kg_audit.session import RECOMMENDED_CONF
from kg_audit.sources.delimited import write_tsv
from kg_audit.streaming import probes

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "taxon_profile": taxon.taxon_profile_job,
    "taxon_present_combinations": taxon.taxon_present_combinations_job,
    "taxon_missing_combinations": taxon.taxon_missing_combinations_job,
    "taxon_field_completeness": taxon.taxon_field_completeness_job,
    "taxon_cohort_coverage": taxon.taxon_cohort_coverage_job,
    "taxon_population_coverage": taxon.taxon_population_coverage_job,
    "whole_class_taxon_profile": taxon.whole_class_taxon_profile_job,
    "whole_class_taxon_combinations": taxon.whole_class_taxon_combinations_job,
    "taxon_term_collection": feeds.taxon_term_collection_job,
    "taxon_common_name_feed": feeds.taxon_common_name_feed_job,
    "taxon_alias_feed": feeds.taxon_alias_feed_job,
    "commons_profile": commons.commons_profile_job,
    "commons_facts": commons.commons_facts_job,
    "commons_presence_flags": commons.commons_presence_flags_job,
    "commons_field_rates": commons.commons_field_rates_job,
    "commons_combinations_by_depth": commons.commons_combinations_by_depth_job,
    "seed_facts": seeds.seed_facts_job,
    "seed_cards": seeds.seed_cards_job,
    "taxon_profile_cards": cards.taxon_profile_cards_job,
    "commons_profile_cards": cards.commons_profile_cards_job,
    "statement_keywords": search.statement_keywords_job,
    "search_documents": search.search_documents_job,
    "term_lookup": search.term_lookup_job,
    "probe_match_summary": search.probe_match_summary_job,
    "probe_daily_counts": probes.probe_daily_counts_job,
    "class_size": languages.class_size_job,
    "labelled_class_size": languages.labelled_class_size_job,
    "label_language_coverage": languages.label_language_coverage_job,
    "approx_label_language_coverage": languages.approx_label_language_coverage_job,
    "language_field_completeness": languages.language_field_completeness_job,
    "term_counts": languages.term_counts_job,
    "resolve_labels": statements.resolve_labels_job,
    "alias_strings": terms.alias_strings_job,
}


def build_session(app: str = "kg-audit") -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kg_audit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the audits")
    run = sub.add_parser("run", help="run one audit")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding one Parquet file per table")
    run.add_argument("--out", required=True, help="where to store the result")
    run.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    spark = build_session(f"kg-audit {args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.format == "tsv":
        nested = [f.name for f in result.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
        if nested:
            parser.error(f"{args.job} has nested columns {nested}; store it as parquet")
        write_tsv(result, args.out, single_file=False)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0
