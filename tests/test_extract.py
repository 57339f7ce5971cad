from courtlake.sources import extract, pages as page_fetches
from pages import SITE, award_page, injury_index, injury_page, pages_df, salary_page, stats_page

AWARDS = SITE + "/league/0/history/awards/_/year/"
SALARIES = SITE + "/league/0/salaries/_/year/2022"
STATS = SITE + "/league/0/stats/player/_/season/2022/seasontype/2"


def test_current_fetch_is_latest_successful(spark):
    df = pages_df(spark, [(1, AWARDS + "2021", "2021", 0, "<p>old</p>"), (2, AWARDS + "2021", "2021", 5, None),
                          (3, AWARDS + "2021", "2021", 3, "<p>new</p>"), (4, AWARDS + "2020", "2020", 0, None)])
    got = page_fetches.current_page_fetches(df).collect()
    assert [(r.url, r.page_id, r.html, r.fetches, r.failures) for r in got] == [
        (AWARDS + "2021", 3, "<p>new</p>", 3, 1)]


def test_award_lines_round_trip(spark):
    lines = [("MVP", "Ann Lee, Reds", "10 PPG"), (None, "Bo Li, Reds", ""), ("Rookie", "Cy Ma, Blue", "3 PPG")]
    df = pages_df(spark, [(1, AWARDS + "2021", "2021", 0, award_page(2021, lines)),
                          (2, AWARDS + "1999", "1999", 0, award_page(1999, lines))])
    got = [(r.AWARD, r.RECIPIENT, r.STATS, r.season, r.row_pos)
           for r in extract.extract_award_rows(df).orderBy("row_pos").collect()]
    assert got == [("MVP", "Ann Lee, Reds", "10 PPG", "2021", 1), (None, "Bo Li, Reds", None, "2021", 2),
                   ("Rookie", "Cy Ma, Blue", "3 PPG", "2021", 3)]


def test_salary_pages_follow_page_order_and_reject_ragged(spark):
    p1 = [("RK", "NAME", "TEAM", "SALARY"), ("1", "Ann", "Reds", "$10")]
    p2 = [("RK", "NAME", "TEAM", "SALARY"), ("2", "Bo", "Reds", "$5")]
    df = pages_df(spark, [(1, SALARIES + "/page/2", "2021-2022", 0, salary_page(2, 3, p2)),
                          (2, SALARIES, "2021-2022", 0, salary_page(1, 3, p1)),
                          (3, SALARIES + "/page/3", "2021-2022", 0, salary_page(3, 3, p1, ragged=True))])
    got = [(r.NAME, r.season, r.row_pos) for r in extract.extract_salary_rows(df).orderBy("row_pos").collect()]
    assert got == [("Ann, G", "2021_2022", 1), ("Bo, G", "2021_2022", 2)]
    rejected = [(r.page_id, r.url) for r in extract.page_quarantine(df).collect()]
    assert rejected == [(3, SALARIES + "/page/3")]
    follow = sorted((r.page_id, r.page, r.url) for r in extract.salary_page_followups(df).collect())
    assert follow == [(2, 2, SALARIES + "/page/2"), (2, 3, SALARIES + "/page/3")]


def test_stats_halves_zip_and_odd_pages_are_rejected(spark):
    vals = ["G", "10"] + ["1.0"] * 16 + ["0", "0"]  # POS and the 19 measures
    lines = [("1", "Ann Lee", "BOS", vals), ("2", "Bo Li", "NY", vals)]
    df = pages_df(spark, [(1, STATS, "Season_Regular_2021_22", 0, stats_page(lines)),
                          (2, STATS.replace("2022", "2023"), "Postseason_2022_23", 0, stats_page(lines, True))])
    got = [(r.RK, r.Name, r.POS, r.TD3, r.season, r.season_phase, r.row_pos)
           for r in extract.extract_stat_rows(df).orderBy("row_pos").collect()]
    assert got == [("1", "Ann Lee BOS", "G", "0", "2021_22", "Regular", 1),
                   ("2", "Bo Li NY", "G", "0", "2021_22", "Regular", 2)]
    assert [r.page_id for r in extract.page_quarantine(df).collect()] == [2]
    links = extract.stats_season_links(df).collect()
    assert {(r.url, r.table_name) for r in links} == {
        (SITE + "/league/0/stats/player/_/season/2022/seasontype/2", "Season_Regular_2021_22")}


def test_injury_pages_are_found_through_the_index(spark):
    index = SITE + "/league/0/injury"
    knee = index + "/sore-knee"
    lines = [("PLAYER", "TEAM", "INJURED ON", "RETURNED", "DAYS MISSED"), ("Ann", "BOS", "5 March 2021", "", "3")]
    df = pages_df(spark, [(1, index, "index", 0, injury_index(["Sore knee"])),
                          (2, knee, "Sore knee", 0, injury_page(lines)),
                          (3, index + "/unlinked", "Other", 0, injury_page(lines))])
    got = [(r.PLAYER, r.RETURNED, r.injury, r.row_pos) for r in extract.extract_injury_rows(df).collect()]
    assert got == [("Ann", "", "Sore_knee", 1)]
    assert [(r.url, r.injury_type) for r in extract.injury_type_links(df).collect()] == [(knee, "Sore knee")]
    kinds = {r.kind: list(r.headers) for r in extract.page_header_names(df).collect()}
    assert kinds == {"injuries": ["PLAYER", "TEAM", "INJURED ON", "RETURNED", "DAYS MISSED"]}


def test_season_option_links_clean_urls(spark):
    df = pages_df(spark, [(1, AWARDS + "2021", "2021", 0, award_page(2021, []))])
    got = [(r.option_pos, r.url, r.label) for r in extract.season_option_links(df).collect()]
    assert got == [(2, "https://courtstats.example/league/0/history/awards/_/year/2021", "2021")]
