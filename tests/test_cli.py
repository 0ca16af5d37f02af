"""The command line lists the audits and stores one audit's result."""

from __future__ import annotations

import os
import tempfile

from kg_audit.cli import JOBS, main
from support import data_root


def test_list_names_every_audit_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == sorted(JOBS)
    assert all(line.split("\t")[1] for line in lines)


def test_run_stores_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="kg-audit-cli-"), "rates")
    tables = os.path.join(data_root(), "sf0.001")
    assert main(["run", "commons_field_rates", "--tables", tables, "--out", out, "--format", "tsv"]) == 0
    rows = spark.read.option("sep", "\t").option("header", "true").csv(out).collect()
    assert [r["field"] for r in sorted(rows, key=lambda r: int(r["position"]))][0] == "label"
    assert len(rows) == 5
