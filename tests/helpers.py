"""Builders of small source tables for tests (all values made up for the tests)."""

from courtlake import schemas

MEASURE_DEFAULTS = {m: "1.0" for m in schemas.MEASURES}
MEASURE_DEFAULTS.update({"GP": "10", "DD2": "0", "TD3": "0"})


def stats_df(spark, rows):
    """rows: dicts with at least Name, season, season_phase; other columns default."""
    out = []
    for i, r in enumerate(rows):
        full = {"RK": str(i + 1), "POS": "G", **MEASURE_DEFAULTS, "row_pos": i + 1, **r}
        out.append(tuple(full[c] for c in schemas.STATS.fieldNames()))
    return spark.createDataFrame(out, schemas.STATS)


def teams_df(spark, rows=(("BOS", "Boston Blue"), ("NY", "New York Gold"))):
    return spark.createDataFrame(list(rows), schemas.TEAMS)


def seasons_df(spark, seasons=("2020_21", "2021_22", "2022_23")):
    rows = []
    for s in seasons:
        y = int(s[:4])
        rows.append((f"01-10-{y}", f"30-06-{y + 1}", s, f"15-04-{y + 1}", f"01-06-{y + 1}", f"20-06-{y + 1}",
                     "Normal", "272", "Boston Blue", "New York Gold"))
    return spark.createDataFrame(rows, schemas.SEASONS)


def salaries_df(spark, rows):
    """rows: (NAME, TEAM, SALARY, season 'YYYY-YYYY', row_pos)."""
    return spark.createDataFrame([(str(i), n, t, s, season, pos) for i, (n, t, s, season, pos) in enumerate(rows)],
                                 schemas.SALARIES)


def awards_df(spark, rows):
    """rows: (AWARD, RECIPIENT, season end year, row_pos)."""
    return spark.createDataFrame([(a, r, None, s, p) for a, r, s, p in rows], schemas.AWARDS)


def injuries_df(spark, rows):
    """rows: (PLAYER, INJURED_ON, RETURNED, DAYS_MISSED, flag, row_pos)."""
    return spark.createDataFrame([(p, "BOS", a, b, d, f, pos) for p, a, b, d, f, pos in rows], schemas.INJURIES)


def shuffle_bytes(spark):
    """Size of the shuffle files that a local session keeps."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return sum(f.length() for f in files if f.getName().startswith("shuffle_"))
