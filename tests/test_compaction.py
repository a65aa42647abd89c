"""Compacted tables stage to the same models, and no row is lost."""

from collections import Counter

import pytest

from metagame.plans.compaction import archived_rows, compact_raw_tables
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import STATISTICS_TABLES, append_rows, read_table


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_models_stay_and_nothing_is_lost(spark, data_dir, tmp_path, folder):
    given, base = f"{data_dir}/{folder}", str(tmp_path)
    before = {name: rows(read_table(spark, given, name)) for name in STATISTICS_TABLES}
    models = [name for name in Warehouse.STAGING if name.startswith("stg_smogon")]
    staged = {name: rows(Warehouse(spark, given).model(name)) for name in models}
    for name in STATISTICS_TABLES:
        append_rows(read_table(spark, given, name), base, name)
    report = compact_raw_tables(spark, base).collect()
    for name in STATISTICS_TABLES:
        after = rows(read_table(spark, base, name))
        assert after + rows(archived_rows(spark, base, name)) == before[name]
        months = {r.month: (r.rows_before, r.rows_after) for r in report if r.table_name == name}
        month_at = read_table(spark, base, name).columns.index("month")
        count = lambda counted: Counter({m: sum(n for r, n in counted.items() if r[month_at] == m) for m in months})
        assert months == {m: (count(before[name])[m], count(after)[m]) for m in months} and sum(count(before[name]).values()) == sum(before[name].values())
    assert {name: rows(Warehouse(spark, base).model(name)) for name in models} == staged
    assert all(r.rows_before == r.rows_after for r in compact_raw_tables(spark, base).collect())
    append_rows(read_table(spark, given, "raw_usage"), base, "raw_usage")
    assert rows(Warehouse(spark, base).stg_smogon_usage) == staged["stg_smogon_usage"]
    month = next(iter(before["raw_usage"]))[2]
    assert read_table(spark, base, "raw_usage", [month]).count() == read_table(spark, base, "raw_usage").where(f"month = '{month}'").count() > 0
