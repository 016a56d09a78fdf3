import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert rows_of(df) == expected
