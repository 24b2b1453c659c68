"""Telemetry audits against the SQL kept beside them, run by DuckDB."""

import duckdb
import pytest

from telegrid.plans import telemetry


@pytest.mark.parametrize("name,sql", [
    ("duplicate_deliveries", telemetry.DUPLICATE_DELIVERIES_SQL),
    ("offset_gaps", telemetry.OFFSET_GAPS_SQL),
    ("message_key_parts", telemetry.MESSAGE_KEY_PARTS_SQL),
    ("malformed_keys_by_partition", telemetry.MALFORMED_KEYS_BY_PARTITION_SQL),
    ("tenant_device_collisions", telemetry.TENANT_DEVICE_COLLISIONS_SQL),
    ("producer_retries", telemetry.PRODUCER_RETRIES_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_audits_match_sql(spark, request, name, sql, which):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW telemetry_messages AS SELECT * FROM '{d}/telemetry_messages.parquet'")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    exp = sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in cur.fetchall()), key=repr)
    df = getattr(telemetry, name)(spark, d)
    got = sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=repr)
    assert df.columns == cols and got == exp
