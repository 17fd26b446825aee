"""References between columns against a direct comparison of their values."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest

from ledgerloom.operators.references import KINDS
from ledgerloom.plans.quality import reference_audit
from ledgerloom.sources.tables import SCHEMAS, load_table

from .conftest import data_dir, write_tables


@pytest.mark.parametrize("min_share", [0.9, 0.3])
def test_references_equal_a_comparison_of_all_columns(spark, min_share):
    location, path = data_dir("odd"), tempfile.mkdtemp() + "/broken"
    columns = {}
    for name in SCHEMAS:
        table = load_table(spark, location, name)
        rows = table.collect()
        for f in table.schema.fields:
            if f.dataType.simpleString() in KINDS:
                columns[name, f.name] = Counter(r[f.name] for r in rows if r[f.name] is not None)
    want, broken = {}, Counter()
    for a, own in columns.items():
        for b, others in columns.items():
            missing = own.keys() - others.keys()
            if a != b and own and (len(own) - len(missing)) / len(own) >= min_share:
                want[a + b] = (len(own), len(missing), sum(own[v] for v in missing))
                broken.update({(a + b, v): own[v] for v in missing})
    got = {tuple(r[:4]): tuple(r[4:]) for r in reference_audit(spark, location, min_share, path).collect()}
    assert want and got == want
    stored = spark.read.parquet(path + "/*").collect()
    assert Counter((tuple(r[:4]), json.loads(r.row)[r.from_column]) for r in stored) == broken


def test_columns_without_values_refer_to_nothing(spark):
    location = write_tables(spark, {"load_rounds": [(1, 1), (2, 1), (3, 2)]})  # made up: rounds are among the ids
    got = [tuple(r) for r in reference_audit(spark, location, 0.6).collect()]
    assert sorted(got) == [("load_rounds", "msg_id", "load_rounds", "round", 3, 1, 1), ("load_rounds", "round", "load_rounds", "msg_id", 2, 0, 0)]
