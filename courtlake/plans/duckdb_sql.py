"""The same queries stated in SQL for DuckDB: an independent statement of what they return.

Each constant is one query over the landed tables registered as views under
their own names (teams, seasons, stats, salaries, injuries, awards, logs,
user_events).  The tests compare the Spark jobs with these.  Means are
rounded half up with integer arithmetic, so they agree with Spark's exact
decimal rounding rather than with floating-point averages.
"""

from __future__ import annotations

from courtlake.schemas import COUNT_MEASURES, MEASURES


def _half_up(scaled_sum: str, count: str, factor: int) -> str:
    """round(scaled_sum / count * factor) half away from zero, as an integer."""
    return (f"(sign({scaled_sum}) * ((2 * {factor} * abs({scaled_sum}) + ({count})) // (2 * ({count}))))")


def _typed(m: str) -> str:
    if m in COUNT_MEASURES:
        return f'TRY_CAST(trunc(TRY_CAST(f."{m}" AS DECIMAL(38,18))) AS INTEGER) AS "{m}"'
    return f'TRY_CAST(f."{m}" AS DECIMAL(5,1)) AS "{m}"'


_MEASURE_LIST = ", ".join(f'l."{m}"' for m in MEASURES)
_MEASURE_NAMES = ", ".join(f'"{m}"' for m in MEASURES)

# The silver model, with natural identities in place of generated keys.
SILVER_CTES = f"""
WITH dim_teams AS (
  SELECT CAST(row_number() OVER (ORDER BY Name, Abbreviation) AS INTEGER) AS SK, Abbreviation, Name FROM teams
), dim_seasons AS (
  SELECT CAST(row_number() OVER (ORDER BY season, season_start) AS INTEGER) AS SK, season,
         CAST(try_strptime(season_start, '%d-%m-%Y') AS DATE) AS season_start,
         CAST(try_strptime(season_end, '%d-%m-%Y') AS DATE) AS season_end,
         CAST(try_strptime(playoff_start_date, '%d-%m-%Y') AS DATE) AS playoff_start_date,
         CAST(try_strptime(finals_start_date, '%d-%m-%Y') AS DATE) AS finals_start_date,
         CAST(try_strptime(finals_end_date, '%d-%m-%Y') AS DATE) AS finals_end_date,
         season_type, season_length_days, champion, runner_up
  FROM seasons
), sal_lines AS (
  SELECT *, split_part(NAME, ',', 1) AS player_name,
         split_part(season, '-', 1) || '_' || right(split_part(season, '-', 2), 2) AS s
  FROM salaries WHERE NAME IS DISTINCT FROM 'NAME'
), sal_flags AS (
  SELECT *, CASE WHEN lag(SALARY) OVER w IS NOT NULL AND SALARY IS NOT NULL AND lag(SALARY) OVER w <> SALARY
                 THEN 1 ELSE 0 END AS change_flag
  FROM sal_lines WINDOW w AS (PARTITION BY NAME ORDER BY s, row_pos)
), sal_streaks AS (
  SELECT *, sum(change_flag) OVER (PARTITION BY player_name ORDER BY s, row_pos) AS streak FROM sal_flags
), dim_salary AS (
  SELECT player_name AS Player, TEAM AS team, streak, SALARY AS salary_text,
         TRY_CAST(replace(replace(SALARY, '$', ''), ',', '') AS DECIMAL(10,0)) AS salary,
         min(s) AS start_season, max(s) AS end_season, (SELECT max(s) FROM sal_lines) AS current_season
  FROM sal_streaks GROUP BY player_name, TEAM, streak, SALARY
), award_rows AS (
  SELECT a.season AS raw_season, a.row_pos, split_part(a.RECIPIENT, ',', 1) AS Player, a.STATS AS Stats,
         last_value(a.AWARD IGNORE NULLS) OVER (PARTITION BY a.season ORDER BY a.row_pos
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Award,
         TRY_CAST(a.season AS INTEGER) AS end_year
  FROM awards a
), dim_awards AS (
  SELECT raw_season, row_pos, Player, Award, Stats,
         CAST(end_year - 1 AS VARCHAR) || '_' || lpad(CAST(end_year % 100 AS VARCHAR), 2, '0') AS season
  FROM award_rows
), dim_injuries AS (
  SELECT PLAYER AS Player, TEAM AS team,
         CAST(try_strptime(INJURED_ON, '%d %B %Y') AS DATE) AS injured_on,
         CAST(try_strptime(RETURNED, '%d %B %Y') AS DATE) AS returned,
         DAYS_MISSED AS days_missed, replace(flag, ' ', '_') AS injury, flag, row_pos,
         row_number() OVER (PARTITION BY flag, row_pos) AS copy_no
  FROM injuries WHERE PLAYER IS DISTINCT FROM 'PLAYER'
), stat_tokens AS (
  SELECT *, string_split(Name, ' ') AS tok FROM stats
), stat_lines AS (
  SELECT *, split_part(tok[len(tok)], '/', 1) AS team_code, array_to_string(tok[1:len(tok) - 1], ' ') AS PlayerName
  FROM stat_tokens
), merged AS (
  SELECT DISTINCT l.RK, l.PlayerName, t.SK AS SKTeam, l.POS, {_MEASURE_LIST}, l.season, l.season_phase
  FROM stat_lines l LEFT JOIN dim_teams t ON t.Abbreviation = l.team_code
), injury_seasons AS (
  SELECT DISTINCT i.flag, i.row_pos, i.copy_no, i.Player, i.days_missed, d.season
  FROM dim_injuries i JOIN dim_seasons d
    ON (i.injured_on BETWEEN d.season_start AND d.season_end) OR (i.returned BETWEEN d.season_start AND d.season_end)
), fact_lines AS (
  SELECT m.*, v.Player AS version_player, v.team AS version_team, v.streak AS version_streak,
         v.salary_text AS version_salary_text, v.salary
  FROM merged m LEFT JOIN dim_salary v
    ON v.Player = m.PlayerName AND m.season >= v.start_season AND m.season <= v.end_season
), fact AS (
  SELECT f.RK, f.PlayerName, f.SKTeam, f.POS, {", ".join(_typed(m) for m in MEASURES)}, f.season, f.season_phase,
         f.version_player, f.version_team, f.version_streak, f.version_salary_text, f.salary,
         (SELECT count(*) FROM dim_awards a WHERE f.season_phase = 'Regular' AND a.Player = f.PlayerName
                                               AND a.season = f.season) AS award_count,
         (SELECT count(*) FROM injury_seasons i WHERE f.season_phase = 'Regular' AND i.Player = f.PlayerName
                                                    AND i.season = f.season) AS injury_count,
         CASE WHEN f.season_phase = 'Regular' THEN
           (SELECT trunc(sum(TRY_CAST(i.days_missed AS DECIMAL(38,6)))) FROM injury_seasons i
             WHERE i.Player = f.PlayerName AND i.season = f.season) END AS injury_days
  FROM fact_lines f
)
"""


def _mean2(col: str) -> str:
    return (f"CAST({_half_up(f'CAST(sum({col}) * 10 AS HUGEINT)', f'count({col})', 10)} AS DOUBLE) / 100")


TEAM_BASIC_STATS_AGG_SQL = SILVER_CTES + f"""
SELECT t.Name,
       CASE WHEN count(f.PTS) > 0 THEN {_mean2('f.PTS')} END AS avg_player_points_per_game,
       CASE WHEN count(f."MIN") > 0 THEN {_mean2('f."MIN"')} END AS avg_player_minutes_per_game,
       CASE WHEN count(f.AST) > 0 THEN {_mean2('f.AST')} END AS avg_player_assist_per_game,
       f.season
FROM fact f JOIN dim_teams t ON t.SK = f.SKTeam
GROUP BY t.Name, f.SKTeam, f.season
"""

MOST_SCORING_TEAMS_SQL = f"""
WITH agg AS ({TEAM_BASIC_STATS_AGG_SQL}),
top_teams AS (
  SELECT Name FROM agg GROUP BY Name
  ORDER BY avg(CAST(avg_player_points_per_game AS DECIMAL(20,2))) DESC NULLS LAST, Name LIMIT 7)
SELECT Name AS TeamName, avg_player_points_per_game, avg_player_minutes_per_game, avg_player_assist_per_game, season
FROM agg WHERE Name IN (SELECT Name FROM top_teams)
"""

MVP_STATS_SQL = SILVER_CTES + """
SELECT f.PlayerName, f.POS AS position, f.GP AS games_played, f.PTS AS points, f."MIN" AS minutes_per_game,
       f.AST AS asist_per_game, f.DD2 AS double_double, f.TD3 AS triple_double, f.REB AS rebounds_per_game,
       f.season, a.Award
FROM fact f JOIN dim_awards a
  ON f.season_phase = 'Regular' AND a.Player = f.PlayerName AND a.season = f.season AND a.Award = 'MVP'
"""

SALARIES_STATS_SQL = SILVER_CTES + f"""
, paid AS (
  SELECT t.Name, f.season, f.PlayerName, f.salary
  FROM fact f JOIN dim_teams t ON t.SK = f.SKTeam
  WHERE f.version_player IS NOT NULL
), summary AS (
  SELECT Name, season,
         CAST(CAST({_half_up('CAST(sum(salary) AS HUGEINT)', 'count(salary)', 100)} AS DECIMAL(13,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(13,2)) AS avg_salary,
         CAST(min(salary) AS DECIMAL(11,0)) AS min_salary, max(salary) AS top
  FROM paid GROUP BY Name, season HAVING count(salary) > 0
)
SELECT s.avg_salary, s.min_salary, CAST(s.top AS DECIMAL(11,0)) AS max_salary, s.Name AS TeamName, s.season,
       p.PlayerName AS BestPaidPlayer
FROM summary s JOIN paid p ON p.Name = s.Name AND p.season = s.season AND p.salary = s.top
"""

SALARIES_RUNAWAY_SQL = f"""
WITH stats_rows AS ({SALARIES_STATS_SQL}),
top_teams AS (SELECT TeamName FROM stats_rows GROUP BY TeamName ORDER BY avg(max_salary) DESC, TeamName LIMIT 15)
SELECT * FROM stats_rows WHERE TeamName IN (SELECT TeamName FROM top_teams)
"""

AVG_DAYS_MISSED_BY_TEAM_PLAYER_SQL = SILVER_CTES + f"""
, per_group AS (
  SELECT SKTeam, season, CAST(sum(coalesce(CAST(injury_days AS INTEGER), 0)) AS HUGEINT) AS days,
         count(DISTINCT PlayerName) AS players
  FROM fact GROUP BY SKTeam, season
)
SELECT t.Name AS TeamName, g.SKTeam, g.season,
       CAST({_half_up('g.days', 'g.players', 10)} AS DOUBLE) / 10 AS avg_days_missed_by_player,
       d.season_length_days
FROM per_group g JOIN dim_teams t ON t.SK = g.SKTeam JOIN dim_seasons d ON d.season = g.season
"""

LAST_FIVE_SEASON_MOST_INJURED_TEAMS_SQL = f"""
WITH days AS ({AVG_DAYS_MISSED_BY_TEAM_PLAYER_SQL}),
in_range AS (SELECT * FROM days WHERE season BETWEEN '2019_20' AND '2023_24'),
top_teams AS (
  SELECT TeamName FROM in_range GROUP BY TeamName
  ORDER BY avg(CAST(avg_days_missed_by_player AS DECIMAL(20,1))) DESC, TeamName LIMIT 10)
SELECT * FROM in_range WHERE TeamName IN (SELECT TeamName FROM top_teams)
"""

ROSTER_SIZES_SQL = SILVER_CTES + """
SELECT SKTeam, season, count(DISTINCT PlayerName) AS players, count(*) AS fact_rows
FROM fact WHERE SKTeam IS NOT NULL GROUP BY SKTeam, season
"""

FACT_COVERAGE_BY_SEASON_SQL = SILVER_CTES + """
SELECT season, season_phase, count(*) AS fact_rows, count(*) FILTER (WHERE SKTeam IS NULL) AS without_team,
       count(*) FILTER (WHERE version_player IS NULL) AS without_salary,
       count(*) FILTER (WHERE award_count > 0) AS with_awards,
       count(*) FILTER (WHERE injury_count > 0) AS with_injuries
FROM fact GROUP BY season, season_phase
"""

SEASON_SCORING_LEADERS_SQL = SILVER_CTES + """
, regular AS (SELECT * FROM fact WHERE season_phase = 'Regular' AND PTS IS NOT NULL)
SELECT season, PlayerName, SKTeam, PTS, GP FROM regular r
WHERE PTS = (SELECT max(PTS) FROM regular x WHERE x.season = r.season)
"""

DIM_TEAMS_SQL = SILVER_CTES + "SELECT SK, Abbreviation, Name FROM dim_teams"

DIM_SEASONS_SQL = SILVER_CTES + "SELECT * FROM dim_seasons"

SALARY_VERSIONS_SQL = SILVER_CTES + """
SELECT Player, team, salary, start_season, end_season, current_season FROM dim_salary
"""

CURRENT_SALARY_VERSIONS_SQL = SILVER_CTES + """
SELECT Player, team, salary, start_season FROM dim_salary WHERE end_season = current_season
"""

BEST_PAID_PLAYER_BY_SEASON_SQL = SILVER_CTES + """
, candidates AS (
  SELECT d.season, v.Player, v.team, v.salary FROM dim_seasons d
  JOIN dim_salary v ON d.season >= v.start_season AND d.season <= v.end_season AND v.salary IS NOT NULL
)
SELECT * FROM candidates c WHERE salary = (SELECT max(salary) FROM candidates x WHERE x.season = c.season)
"""

SALARY_STREAKS_SQL = SILVER_CTES + """
SELECT NAME, s AS season, row_pos, CAST(change_flag AS INTEGER) AS change_flag, CAST(streak AS BIGINT) AS streak
FROM sal_streaks
"""

SALARY_BY_POSITION_SQL = f"""
WITH lines AS (
  SELECT split_part(season, '-', 1) || '_' || right(split_part(season, '-', 2), 2) AS season,
         trim(string_split(NAME, ',')[-1]) AS position,
         TRY_CAST(replace(replace(SALARY, '$', ''), ',', '') AS DECIMAL(10,0)) AS amount
  FROM salaries WHERE NAME IS DISTINCT FROM 'NAME' AND contains(NAME, ',')
)
SELECT season, position, count(*) AS lines,
       CASE WHEN count(amount) > 0 THEN
         CAST(CAST({_half_up('CAST(sum(amount) AS HUGEINT)', 'count(amount)', 100)} AS DECIMAL(14,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2)) END AS avg_salary,
       max(amount) AS max_salary
FROM lines GROUP BY season, position
"""

SALARY_PARSE_QUARANTINE_SQL = """
SELECT RK, NAME, TEAM, SALARY, season, row_pos FROM salaries
WHERE NAME IS DISTINCT FROM 'NAME' AND TRY_CAST(replace(replace(SALARY, '$', ''), ',', '') AS DECIMAL(10,0)) IS NULL
"""

UNRESOLVED_TEAM_CODES_SQL = SILVER_CTES + """
SELECT team_code, count(*) AS stat_lines, min(season) AS first_season, max(season) AS last_season
FROM stat_lines WHERE team_code NOT IN (SELECT Abbreviation FROM teams) GROUP BY team_code
"""

REPEATED_STAT_LINES_SQL = f"""
SELECT Name, season, season_phase, RK, count(*) AS copies, min(row_pos) AS first_row_pos
FROM stats GROUP BY RK, Name, POS, {_MEASURE_NAMES}, season, season_phase HAVING count(*) >= 2
"""

PLAYER_CAREER_SPAN_SQL = SILVER_CTES + f"""
, distinct_lines AS (
  SELECT DISTINCT RK, Name, POS, {_MEASURE_NAMES}, season, season_phase, PlayerName FROM stat_lines
)
SELECT PlayerName, min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons,
       count(*) AS stat_lines
FROM distinct_lines WHERE PlayerName <> '' GROUP BY PlayerName
"""

TOP_INJURED_PLAYERS_SQL = SILVER_CTES + """
SELECT Player, CAST(coalesce(sum(TRY_CAST(days_missed AS BIGINT)), 0) AS BIGINT) AS total_days,
       count(*) AS injuries
FROM dim_injuries GROUP BY Player ORDER BY total_days DESC, Player LIMIT 10
"""

INJURY_TYPES_BY_SEASON_SQL = SILVER_CTES + """
SELECT d.season, i.injury, count(*) AS injuries, count(DISTINCT i.Player) AS players
FROM dim_injuries i JOIN dim_seasons d ON i.injured_on BETWEEN d.season_start AND d.season_end
GROUP BY d.season, i.injury
"""

INJURIES_UNMATCHED_PLAYERS_SQL = SILVER_CTES + """
SELECT Player, count(*) AS injuries FROM dim_injuries
WHERE Player NOT IN (SELECT PlayerName FROM stat_lines) GROUP BY Player
"""

AWARD_RECIPIENTS_UNMATCHED_SQL = SILVER_CTES + """
SELECT a.Player, a.Award, a.season FROM dim_awards a
WHERE a.season IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stat_lines l WHERE l.season_phase = 'Regular' AND l.PlayerName = a.Player AND l.season = a.season)
"""

CHAMPION_TEAM_AVERAGES_SQL = f"""
WITH agg AS ({TEAM_BASIC_STATS_AGG_SQL})
SELECT s.season, s.champion, a.avg_player_points_per_game, a.avg_player_minutes_per_game,
       a.avg_player_assist_per_game
FROM seasons s JOIN agg a ON a.season = s.season AND a.Name = s.champion
"""

LOG_COUNTS_BY_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, level, count(*) AS events
FROM logs WHERE event_time IS NOT NULL GROUP BY ALL
"""

USER_COMMAND_COUNTS_SQL = """
SELECT command, api_version, count(*) AS rows, count(DISTINCT event_id) AS events, count(DISTINCT userid) AS users
FROM user_events GROUP BY command, api_version
"""

DISTINCT_USER_EVENTS_SQL = "SELECT DISTINCT event_id, username, userid, api_version, command FROM user_events"

LOAD_TEAMS_SQL = "SELECT Abbreviation, Name FROM teams"

LOAD_SEASONS_SQL = "SELECT * FROM seasons"

TEAM_PAYROLL_BY_SEASON_SQL = """
WITH lines AS (
  SELECT DISTINCT RK, NAME, TEAM, SALARY, season, row_pos FROM salaries WHERE NAME IS DISTINCT FROM 'NAME'
), typed AS (
  SELECT split_part(season, '-', 1) || '_' || right(split_part(season, '-', 2), 2) AS season, TEAM AS team,
         split_part(NAME, ',', 1) AS player_name,
         TRY_CAST(replace(replace(SALARY, '$', ''), ',', '') AS DECIMAL(10,0)) AS amount
  FROM lines
)
SELECT season, team, count(DISTINCT player_name) AS players, CAST(sum(amount) AS DECIMAL(20,0)) AS payroll,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable_lines
FROM typed GROUP BY season, team
"""
