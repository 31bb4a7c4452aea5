"""The key-prefix predicates of the parallel extract cover every key exactly once."""

from __future__ import annotations

import duckdb

from emporium.sources.jdbc import key_prefix_predicates


def test_prefix_predicates_partition_the_keys():
    con = duckdb.connect()
    # Made-up keys: lower and upper case hex, a non-hex lead, an empty key and a null key.
    con.execute("CREATE TABLE t (id VARCHAR)")
    con.execute("INSERT INTO t VALUES ('0a'), ('ff'), ('Ab'), ('zz'), (''), (NULL), ('9')")
    for digits in (1, 2):
        seen = []
        for clause in key_prefix_predicates("id", digits):
            seen += [r[0] for r in con.execute(f"SELECT id FROM t WHERE {clause}").fetchall()]
        assert sorted(seen, key=str) == sorted(["0a", "ff", "Ab", "zz", "", None, "9"], key=str)
        assert len(key_prefix_predicates("id", digits)) == 16 ** digits + 1
