"""Report queries compared with DuckDB statements that state the same results, at sf0.01."""

import math
from pathlib import Path

import duckdb
import pytest

from ledgerspark.plans import maintenance, reports

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerspark" / "plans" / "sql"
JOBS = {p.stem: getattr(reports, p.stem, None) or getattr(maintenance, p.stem) for p in SQL_DIR.glob("*.sql")}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (x is None or (isinstance(x, float) and math.isnan(x))) else x) for x in rec))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir / "sf0.01"
    for name in ["ledger_history", "stored_budgets"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_statement(spark, duck, data_dir, name):
    got = JOBS[name](spark, str(data_dir / "sf0.01")).toPandas()
    want = duck.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    for c in cols:
        if str(want[c].dtype).startswith("datetime64") or "date" in c or c in ("day", "week_start", "month_start"):
            want[c] = want[c].astype(str).str.replace(r" 00:00:00$", "", regex=True).where(want[c].notna(), None)
            got[c] = got[c].astype(str).str.replace(r" 00:00:00$", "", regex=True).where(got[c].notna(), None)
    assert _rows(got, cols) == _rows(want, cols)
