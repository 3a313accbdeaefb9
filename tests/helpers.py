from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def bag(rows):
    """Rows as a multiset of tuples, decimals and floats normalised."""
    return Counter(tuple(norm(x) for x in r) for r in rows)


def same_rows(df, con, sql):
    """The DataFrame holds exactly the rows of ``sql`` run on DuckDB, repeats counted."""
    got = bag(df.collect())
    cols = ", ".join(f'"{c}"' for c in df.columns)
    exp = bag(con.sql(f"SELECT {cols} FROM ({sql})").fetchall())
    return got == exp, got - exp, exp - got
