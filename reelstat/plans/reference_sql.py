"""Reference SQL (DuckDB dialect) stating what the named jobs compute.

Each query runs over views named like the input tables (``ratings``,
``movies``, ``rating_lines``, ``user_factors``, ``movie_factors``).  The shared
steps are common table expressions: ``deduped`` (one valid latest rating per
pair), ``movies_parsed`` (the movie dimension), ``enriched`` (ratings with
movie and time columns), ``exploded`` (one row per tag) and ``labelled`` (the
hash split).  Tests run these statements and compare them with the Spark jobs.
"""

from __future__ import annotations

# Unicode white space (the White_Space property) in RE2 syntax.
WS = r"[\t\n\v\f\r\x{85}\pZ]"
TITLE_RE = r"^(.*) \(([0-9 \-]*)\)$"

DEDUPED = """
deduped AS (
    SELECT user_id, movie_id, rating, ts FROM (
        SELECT user_id, movie_id, rating, ts,
               row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
        FROM ratings
        WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL
    ) WHERE rn = 1
)"""

MOVIES_PARSED = f"""
movies_trimmed AS (
    SELECT movie_id, regexp_replace(title, '^{WS}+|{WS}+$', '', 'g') AS title, genres FROM movies
),
movies_best AS (
    SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS FIRST) AS rn
        FROM movies_trimmed
    ) WHERE rn = 1
),
movies_parsed AS (
    SELECT movie_id,
           CASE WHEN regexp_matches(title, '{TITLE_RE}') THEN regexp_extract(title, '{TITLE_RE}', 1)
                ELSE title END AS title,
           CASE WHEN regexp_matches(title, '{TITLE_RE}')
                THEN TRY_CAST(trim(split_part(regexp_extract(title, '{TITLE_RE}', 2), '-', 1)) AS INTEGER) END
               AS release_year,
           genres,
           coalesce(list_filter(pieces, lambda x, i: x <> '' AND list_position(pieces, x) = i), []::VARCHAR[]) AS tags
    FROM (
        SELECT *, list_transform(string_split(genres, '|'), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g'))
                  AS pieces
        FROM movies_best
    )
)"""

ENRICHED = """
enriched AS (
    SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.release_year, m.genres,
           DATE '1970-01-01' + CAST(floor((r.ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS review_week,
           CAST(floor((((r.ts % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS review_hour,
           coalesce(m.tags, []::VARCHAR[]) AS tags
    FROM deduped r LEFT JOIN movies_parsed m ON r.movie_id = m.movie_id
)"""

EXPLODED = """
exploded AS (
    SELECT user_id, movie_id, rating, tag, release_year, review_week, review_hour, split
    FROM (SELECT *, unnest(CASE WHEN len(tags) = 0 THEN [NULL::VARCHAR] ELSE tags END) AS tag FROM {source})
)"""

LABELLED = """
hashed AS (
    SELECT *, CAST(('0x' || substr(md5('1:' || user_id || ':' || movie_id), 1, 8)) AS BIGINT) % 10000 < 2000
              AS held
    FROM enriched
),
train_users AS (SELECT DISTINCT user_id FROM hashed WHERE NOT held),
train_movies AS (SELECT DISTINCT movie_id FROM hashed WHERE NOT held),
labelled AS (
    SELECT h.*,
           CASE WHEN NOT held THEN 'train'
                WHEN h.user_id NOT IN (SELECT user_id FROM train_users)
                  OR h.movie_id NOT IN (SELECT movie_id FROM train_movies) THEN 'train'
                ELSE 'test' END AS split
    FROM hashed h
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train)"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


BASE = with_ctes(DEDUPED, MOVIES_PARSED, ENRICHED)
SPLIT = with_ctes(DEDUPED, MOVIES_PARSED, ENRICHED, LABELLED)

DEDUPE_RATINGS = with_ctes(DEDUPED) + " SELECT user_id, movie_id, rating, ts FROM deduped"
PARSE_MOVIES = with_ctes(MOVIES_PARSED) + " SELECT movie_id, title, release_year, genres, tags FROM movies_parsed"
ENRICH_RATINGS = BASE + """
SELECT user_id, movie_id, rating, ts, title, release_year, genres, review_week, review_hour FROM enriched"""
EXPLODE_TAGS = BASE + "," + EXPLODED.format(source="(SELECT *, NULL AS split FROM enriched)") + """
SELECT user_id, movie_id, rating, tag, release_year, review_week, review_hour FROM exploded"""

HASH_SPLIT = SPLIT + " SELECT user_id, movie_id, split FROM labelled"
COLD_START_REPAIR = SPLIT + """
SELECT user_id, movie_id,
       CASE WHEN u AND m THEN 'both' WHEN u THEN 'user' ELSE 'movie' END AS missing
FROM (
    SELECT user_id, movie_id,
           user_id NOT IN (SELECT user_id FROM train_users) AS u,
           movie_id NOT IN (SELECT movie_id FROM train_movies) AS m
    FROM hashed WHERE held
) WHERE u OR m"""

RATINGS_PER_MOVIE = with_ctes(DEDUPED) + " SELECT movie_id, count(*) AS n FROM deduped GROUP BY movie_id"
RATINGS_PER_USER = with_ctes(DEDUPED) + " SELECT user_id, count(*) AS n FROM deduped GROUP BY user_id"
RATINGS_PER_COMBO = BASE + " SELECT genres, count(*) AS n FROM enriched GROUP BY genres"
MEAN_RATING_PER_MOVIE = with_ctes(DEDUPED) + """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM deduped GROUP BY movie_id"""
MEAN_RATING_PER_USER = with_ctes(DEDUPED) + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM deduped GROUP BY user_id"""

DATASET_PROFILE = BASE + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) AS n_combos, count(DISTINCT user_id) * count(DISTINCT movie_id) AS matrix_cells
FROM enriched"""

RATING_SUMMARY = with_ctes(DEDUPED) + """
SELECT avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       (SELECT rating FROM deduped GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS mode_rating
FROM deduped"""

STAR_SHARE = with_ctes(DEDUPED) + """
SELECT avg(CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 1.0 ELSE 0.0 END) AS whole_share,
       avg(CASE WHEN rating IN (0.5, 1.5, 2.5, 3.5, 4.5) THEN 1.0 ELSE 0.0 END) AS half_share
FROM deduped"""

MOVIE_ACTIVITY = with_ctes(DEDUPED) + """,
per AS (SELECT movie_id, count(*) AS n FROM deduped GROUP BY movie_id),
s AS (SELECT avg(n) AS m, count(*) AS k FROM per)
SELECT s.m AS mean_per_movie, count(*) FILTER (WHERE n = 1) AS rated_once,
       count(*) FILTER (WHERE n < s.m) AS below_mean, count(*) FILTER (WHERE n < s.m) / s.k AS below_mean_share
FROM per, s GROUP BY s.m, s.k"""

USER_ACTIVITY = with_ctes(DEDUPED) + """,
per AS (SELECT user_id, count(*) AS n FROM deduped GROUP BY user_id),
s AS (SELECT avg(n) AS m, count(*) AS k FROM per)
SELECT s.m AS mean_per_user, max(n) AS max_per_user, count(*) FILTER (WHERE n < 10) AS users_below_low,
       count(*) FILTER (WHERE n > s.m) / s.k AS share_above_mean,
       count(*) FILTER (WHERE n BETWEEN 20 AND 100) / s.k AS share_in_band
FROM per, s GROUP BY s.m, s.k"""

MEAN_BAND_SHARE = with_ctes(DEDUPED) + """,
pm AS (SELECT movie_id, avg(rating) AS m FROM deduped GROUP BY movie_id),
pu AS (SELECT user_id, avg(rating) AS m FROM deduped GROUP BY user_id)
SELECT 'movie' AS kind, count(*) FILTER (WHERE m > 3 AND m < 4) AS in_band,
       count(*) FILTER (WHERE m > 3 AND m < 4) / count(*) AS share FROM pm
UNION ALL
SELECT 'user', count(*) FILTER (WHERE m > 3 AND m < 4), count(*) FILTER (WHERE m > 3 AND m < 4) / count(*) FROM pu"""


def combo_stats_sql(min_n: int = 50000) -> str:
    return BASE + f""",
g AS (
    SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
    FROM enriched GROUP BY genres HAVING count(*) >= {min_n}
)
SELECT genres, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean_rating, genres NULLS FIRST) AS INTEGER) AS position
FROM g"""


COMBO_STATS = combo_stats_sql()

COMBO_MEANS = BASE + """
SELECT genres, round_even(avg(rating), 1) + 0.0 AS mean_rating
FROM enriched WHERE genres IN ('Drama', 'Comedy', 'Drama|Romance') GROUP BY genres"""

TAG_STATS_CTE = """
tag_stats AS (
    SELECT tag, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
           stddev_samp(rating) / sqrt(count(*)) AS se
    FROM exploded GROUP BY tag
)"""
TAGGED = BASE + "," + EXPLODED.format(source="(SELECT *, NULL AS split FROM enriched)") + "," + TAG_STATS_CTE

TAG_STATS = TAGGED + " SELECT tag, n, n_movies, mean_rating, se FROM tag_stats"


def tag_intervals_sql(min_n: int = 50000) -> str:
    return TAGGED + f"""
SELECT tag, mean_rating, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean_rating, tag NULLS FIRST) AS INTEGER) AS position
FROM tag_stats WHERE n >= {min_n}"""


TAG_INTERVALS = tag_intervals_sql()

TAG_TOTALS = TAGGED + """
SELECT count(tag) AS n_tags, CAST(coalesce(sum(n_movies) FILTER (WHERE tag IS NOT NULL), 0) AS BIGINT) AS sum_tag_movies,
       (SELECT count(DISTINCT movie_id) FROM deduped) AS n_movies, CAST(sum(n) AS BIGINT) AS exploded_rows
FROM tag_stats"""

TOP_TAGS_SHARE = TAGGED + """
SELECT count(*) AS n_top_tags, sum(n) / (SELECT sum(n) FROM tag_stats) AS share
FROM (SELECT n, rank() OVER (ORDER BY n DESC) AS rk FROM tag_stats WHERE tag IS NOT NULL) WHERE rk <= 5"""

RELEASE_YEAR_TREND = BASE + """
SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM enriched GROUP BY release_year"""
WEEKLY_TREND = BASE + """
SELECT review_week, count(*) AS n, avg(rating) AS mean_rating FROM enriched GROUP BY review_week"""
HOURLY_TREND = BASE + """
SELECT review_hour, count(*) AS n, avg(rating) AS mean_rating FROM enriched GROUP BY review_hour"""

PERIOD_MEANS = BASE + """,
y AS (SELECT release_year, avg(rating) AS m FROM enriched GROUP BY release_year),
w AS (SELECT review_week, avg(rating) AS m FROM enriched GROUP BY review_week),
h AS (SELECT review_hour, avg(rating) AS m FROM enriched GROUP BY review_hour)
SELECT 'years_1930_1960' AS period, (SELECT avg(m) FROM y WHERE release_year BETWEEN 1930 AND 1960) AS mean_of_means
UNION ALL SELECT 'years_from_1980', (SELECT avg(m) FROM y WHERE release_year >= 1980)
UNION ALL SELECT 'weeks_1995_1998', (SELECT avg(m) FROM w WHERE year(review_week) BETWEEN 1995 AND 1998)
UNION ALL SELECT 'hours_0_1', (SELECT avg(m) FROM h WHERE review_hour IN (0, 1))"""

TIME_SPAN = BASE + """
SELECT min(release_year) AS first_release_year, max(release_year) AS last_release_year,
       CAST(year(min(review_week)) AS INTEGER) AS first_week_year, CAST(year(max(review_week)) AS INTEGER) AS last_week_year
FROM enriched"""

MOST_RATED_TITLE = BASE + """,
t AS (SELECT title, count(*) AS n FROM enriched WHERE title IS NOT NULL GROUP BY title)
SELECT title, n FROM t WHERE n = (SELECT max(n) FROM t)"""

MOST_ACTIVE_USER = with_ctes(DEDUPED) + """,
u AS (SELECT user_id, count(*) AS n FROM deduped GROUP BY user_id)
SELECT user_id, n FROM u WHERE n = (SELECT max(n) FROM u)"""

PEAK_YEAR_SHARE = BASE + """,
y AS (SELECT release_year, count(*) AS n FROM enriched GROUP BY release_year)
SELECT release_year, n, n / (SELECT sum(n) FROM y) AS share FROM y
WHERE release_year IS NOT NULL AND n = (SELECT max(n) FROM y WHERE release_year IS NOT NULL)"""

FIRST_RATING_ROW = BASE + """
SELECT user_id, movie_id, title, genres FROM enriched ORDER BY user_id, movie_id LIMIT 1"""

MOVIE_SUMMARY = with_ctes(DEDUPED, MOVIES_PARSED) + """,
mu AS (SELECT avg(rating) AS mu FROM deduped),
per AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM deduped GROUP BY movie_id)
SELECT m.movie_id, m.title, m.release_year, coalesce(per.n, 0) AS n, per.s / per.n AS mean_rating,
       coalesce((per.s - per.n * mu.mu) / (per.n + 4.8), 0.0) AS effect
FROM movies_parsed m LEFT JOIN per ON m.movie_id = per.movie_id, mu"""

USER_SUMMARY = with_ctes(DEDUPED) + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       user_id IN (SELECT user_id FROM user_factors) AS has_factors
FROM deduped GROUP BY user_id"""


def _bins(values: str, bins: int, kind: str) -> str:
    """Bins of width (max - min) / (bins - 1) over a subquery ``values`` with column v."""
    return f"""
SELECT '{kind}' AS kind,
       CASE WHEN w = 0 THEN v ELSE ceil(v / w - 0.5 - 1e-8) * w END AS bin_center, count(*) AS n
FROM (SELECT v, (max(v) OVER () - min(v) OVER ()) / {bins - 1} AS w FROM ({values}) WHERE v IS NOT NULL)
GROUP BY 1, 2"""


RATING_HISTOGRAM = with_ctes(DEDUPED) + """
SELECT ceil(rating / 0.25 - 0.5 - 1e-8) * 0.25 AS bin_center, count(*) AS n FROM deduped GROUP BY 1"""

MEAN_HISTOGRAM = (
    with_ctes(DEDUPED)
    + _bins("SELECT avg(rating) AS v FROM deduped GROUP BY movie_id", 50, "movie")
    + " UNION ALL "
    + _bins("SELECT avg(rating) AS v FROM deduped GROUP BY user_id", 30, "user")
)

LOG_COUNT_HISTOGRAM = (
    BASE
    + _bins("SELECT log10(count(*)) AS v FROM deduped GROUP BY movie_id", 50, "movie")
    + " UNION ALL "
    + _bins("SELECT log10(count(*)) AS v FROM deduped GROUP BY user_id", 30, "user")
    + " UNION ALL "
    + _bins("SELECT log10(count(*)) AS v FROM enriched GROUP BY genres", 30, "combo")
)

MEAN_MODEL = SPLIT + """
SELECT 'mean' AS method, sqrt(avg((rating - mu) ^ 2)) AS rmse, count(*) AS n_scored FROM test, mu"""


def ladder_sql(keys: list[str], lam: float, method: str, explode_at: int | None = None) -> str:
    """One sequential effect ladder over the hash split, scored on the test rows.

    Keys before ``explode_at`` are fitted on rating rows, the rest on tag rows.
    """
    ctes = []
    train_src, test_src = "train", "test"
    preds = []
    for i, key in enumerate(keys):
        if explode_at is not None and i == explode_at:
            ctes.append(EXPLODED.format(source=f"(SELECT * FROM labelled)").replace("exploded AS", "exploded AS"))
            prior = " + ".join(f"e{j}.b" for j in range(i)) or "0"
            joins = " ".join(
                f"JOIN e{j} ON x.{keys[j]} IS NOT DISTINCT FROM e{j}.{keys[j]}" for j in range(i)
            )
            ctes.append(
                f"xtrain AS (SELECT x.*, {prior} AS prior FROM exploded x {joins} WHERE x.split = 'train')"
            )
            train_src, test_src = "xtrain", "exploded"
        if train_src == "xtrain":
            later = [j for j in range(explode_at, i)]
            extra = " + ".join(f"e{j}.b" for j in later) or "0"
            joins = " ".join(f"JOIN e{j} ON t.{keys[j]} IS NOT DISTINCT FROM e{j}.{keys[j]}" for j in later)
            resid = f"t.rating - mu.mu - t.prior - ({extra})"
        else:
            earlier = list(range(i))
            extra = " + ".join(f"e{j}.b" for j in earlier) or "0"
            joins = " ".join(f"JOIN e{j} ON t.{keys[j]} IS NOT DISTINCT FROM e{j}.{keys[j]}" for j in earlier)
            resid = f"t.rating - mu.mu - ({extra})"
        ctes.append(
            f"e{i} AS (SELECT t.{key}, sum({resid}) / (count(*) + {float(lam)}) AS b "
            f"FROM {train_src} t {joins}, mu GROUP BY t.{key})"
        )
    joins = " ".join(
        f"LEFT JOIN e{j} ON s.{keys[j]} IS NOT DISTINCT FROM e{j}.{keys[j]}" for j in range(len(keys))
    )
    total = " + ".join(f"e{j}.b" for j in range(len(keys)))
    where = " WHERE s.split = 'test'" if test_src == "exploded" else ""
    body = (
        f" SELECT '{method}' AS method, sqrt(avg((s.rating - p) ^ 2)) AS rmse, count(p) AS n_scored FROM ("
        f"SELECT s.rating, mu.mu + {total} AS p FROM {test_src} s {joins}, mu{where}) s"
    )
    body = body.replace("FROM (SELECT s.rating", "FROM (SELECT s.rating")
    return SPLIT + "," + ",".join(ctes) + body


MOVIE_EFFECTS = ladder_sql(["movie_id"], 0.0, "movie")
USER_EFFECTS = ladder_sql(["movie_id", "user_id"], 0.0, "movie+user")
COMBO_EFFECTS = ladder_sql(["movie_id", "user_id", "genres"], 0.0, "movie+user+combo")
TAG_EFFECTS = ladder_sql(["movie_id", "user_id", "tag"], 0.0, "movie+user+tag", 2)
YEAR_EFFECTS = ladder_sql(["movie_id", "user_id", "tag", "release_year"], 0.0, "movie+user+tag+year", 2)
WEEK_EFFECTS = ladder_sql(
    ["movie_id", "user_id", "tag", "release_year", "review_week"], 0.0, "movie+user+tag+year+week", 2
)
HOUR_EFFECTS = ladder_sql(
    ["movie_id", "user_id", "tag", "release_year", "review_week", "review_hour"],
    0.0,
    "movie+user+tag+year+week+hour",
    2,
)
REGULARIZED_EFFECTS = ladder_sql(["movie_id", "user_id"], 4.8, "regularized movie+user")

MEAN_VS_REGULARIZED = f"""
WITH a AS ({MEAN_MODEL}), b AS ({REGULARIZED_EFFECTS})
SELECT method, rmse, n_scored, 0.0 AS improvement FROM a
UNION ALL
SELECT b.method, b.rmse, b.n_scored, (a.rmse - b.rmse) / a.rmse FROM a, b"""

VALIDATE_RATINGS = """
WITH known AS (SELECT DISTINCT movie_id FROM movies),
flagged AS (
    SELECT r.*,
           NOT coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS bad_rating,
           ts IS NULL AS missing_ts,
           movie_id NOT IN (SELECT movie_id FROM known) AS unknown_movie
    FROM ratings r
)
SELECT user_id, movie_id, rating, ts, 'bad_rating' AS reason FROM flagged WHERE bad_rating
UNION ALL SELECT user_id, movie_id, rating, ts, 'missing_ts' FROM flagged WHERE missing_ts
UNION ALL SELECT user_id, movie_id, rating, ts, 'unknown_movie' FROM flagged WHERE unknown_movie"""

ORPHAN_RATINGS = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

TITLE_CONFLICTS = f"""
SELECT movie_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles,
       count(DISTINCT regexp_replace(title, '^{WS}+|{WS}+$', '', 'g')) AS n_trimmed_titles,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM movies GROUP BY movie_id HAVING count(*) > 1"""

PARSED_LINES = f"""
parsed_raw AS (
    SELECT drop_id, line_no, landed_at, line, t, string_split(t, '::') AS f
    FROM (SELECT *, regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') AS t FROM rating_lines)
),
parsed_f AS (
    SELECT *,
        CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
        CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS m,
        CASE WHEN regexp_matches(f[3], '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
        CASE WHEN regexp_matches(f[4], '^-?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS s
    FROM parsed_raw
),
parsed AS (
    SELECT *, CASE WHEN t = '' THEN 'empty' WHEN len(f) <> 4 THEN 'field_count'
                   WHEN u IS NULL THEN 'bad_user_id' WHEN m IS NULL THEN 'bad_movie_id'
                   WHEN r IS NULL THEN 'bad_rating'
                   WHEN r NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_grid'
                   WHEN s IS NULL THEN 'bad_ts' END AS reason
    FROM parsed_f
)"""

INGEST_RATING_LINES = with_ctes(PARSED_LINES) + """
SELECT drop_id, line_no, landed_at,
       CASE WHEN reason IS NULL THEN u END AS user_id, CASE WHEN reason IS NULL THEN m END AS movie_id,
       CASE WHEN reason IS NULL THEN r END AS rating, CASE WHEN reason IS NULL THEN s END AS ts,
       reason IS NULL AS valid, reason
FROM parsed"""

MERGE_RATING_DROPS = with_ctes(DEDUPED, PARSED_LINES) + """,
versions AS (
    SELECT user_id, movie_id, rating, ts, 0 AS src, -1 AS drop_id, -1 AS line_no FROM deduped
    UNION ALL
    SELECT u, m, r, s, 1, drop_id, line_no FROM parsed WHERE reason IS NULL
)
SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, src DESC, drop_id DESC, line_no DESC) AS rn
    FROM versions
) WHERE rn = 1"""

LATE_LINE_REPORT = with_ctes(PARSED_LINES) + """,
marked AS (
    SELECT *, row_number() OVER (PARTITION BY t ORDER BY drop_id, line_no) > 1 AS replay,
           epoch_us(landed_at) / 1000000.0 AS landed FROM parsed
)
SELECT drop_id, min(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NULL AND landed - s > 604800) AS n_late,
       count(*) FILTER (WHERE reason IS NULL AND s > landed) AS n_ahead,
       count(*) FILTER (WHERE replay) AS n_replayed
FROM marked GROUP BY drop_id"""

MF_PREDICT_STORED = with_ctes(DEDUPED) + """
SELECT r.user_id, r.movie_id,
       list_sum(list_transform(list_zip(u.factors, m.factors), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))
           AS prediction
FROM deduped r LEFT JOIN user_factors u ON r.user_id = u.user_id LEFT JOIN movie_factors m ON r.movie_id = m.movie_id"""

RECOMMEND_TOP_MOVIES = with_ctes(DEDUPED) + """,
scored AS (
    SELECT u.user_id, m.movie_id,
           list_sum(list_transform(list_zip(u.factors, m.factors), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))
               AS score
    FROM user_factors u CROSS JOIN movie_factors m
    WHERE NOT EXISTS (SELECT 1 FROM deduped r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rk FROM scored
) WHERE rk <= 10"""

APPROX_POPULAR_MOVIES = """
SELECT movie_id, count(*) / (SELECT count(*) FROM ratings) AS approx_share
FROM ratings GROUP BY movie_id HAVING count(*) / (SELECT count(*) FROM ratings) >= 0.01"""


YEAR_TEXT_HEAD = f"split_part(regexp_extract(title, '{TITLE_RE}', 2), '-', 1)"
MOVIE_YEAR_QUALITY = with_ctes(MOVIES_PARSED) + f"""
SELECT movie_id, title, reason FROM (
    SELECT movie_id, title,
           CASE WHEN title IS NULL THEN 'no_title'
                WHEN NOT regexp_matches(title, '{TITLE_RE}') THEN 'no_year'
                WHEN trim({YEAR_TEXT_HEAD}) = '' THEN 'empty_year'
                WHEN TRY_CAST(trim({YEAR_TEXT_HEAD}) AS INTEGER) IS NULL THEN 'bad_year'
           END AS reason
    FROM movies_best
) WHERE reason IS NOT NULL"""

LINE_FORMAT_DRIFT = f"""
WITH trimmed AS (
    SELECT drop_id, regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') AS t FROM rating_lines
),
split_lines AS (
    SELECT drop_id, t, string_split(t, '::') AS parts,
           list_transform(string_split(t, '::'), lambda x: replace(lower(x), '_', '')) AS names
    FROM trimmed
),
shaped AS (
    SELECT drop_id,
           CASE WHEN t IS NULL OR t = '' THEN 'empty'
                WHEN NOT regexp_matches(t, '[0-9]') AND len(parts) = 4
                     AND names[1] IN ('userid', 'user') AND names[2] IN ('movieid', 'movie', 'itemid')
                     AND names[3] IN ('rating') AND names[4] IN ('timestamp', 'ts', 'time') THEN 'header'
                WHEN NOT regexp_matches(t, '[0-9]') THEN 'reordered_header'
                WHEN NOT contains(t, '::') AND contains(t, chr(9)) THEN 'tab_separated'
                WHEN NOT contains(t, '::') THEN 'other_separator'
                WHEN len(parts) <> 4 THEN 'field_count'
                WHEN contains(parts[3], ',') THEN 'decimal_comma'
                ELSE 'standard'
           END AS shape
    FROM split_lines
)
SELECT drop_id, count(*) AS n_lines,
       count_if(shape = 'standard') AS n_standard,
       count_if(shape = 'empty') AS n_empty,
       count_if(shape = 'header') AS n_header,
       count_if(shape = 'reordered_header') AS n_reordered_header,
       count_if(shape = 'tab_separated') AS n_tab_separated,
       count_if(shape = 'other_separator') AS n_other_separator,
       count_if(shape = 'decimal_comma') AS n_decimal_comma,
       count_if(shape = 'field_count') AS n_field_count,
       1 - count_if(shape = 'standard') / count(*) AS off_format_share
FROM shaped GROUP BY drop_id"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "dedupe_ratings": DEDUPE_RATINGS,
        "parse_movies": PARSE_MOVIES,
        "movie_year_quality": MOVIE_YEAR_QUALITY,
        "enrich_ratings": ENRICH_RATINGS,
        "explode_tags": EXPLODE_TAGS,
        "hash_split": HASH_SPLIT,
        "cold_start_repair": COLD_START_REPAIR,
        "ratings_per_movie": RATINGS_PER_MOVIE,
        "ratings_per_user": RATINGS_PER_USER,
        "ratings_per_combo": RATINGS_PER_COMBO,
        "mean_rating_per_movie": MEAN_RATING_PER_MOVIE,
        "mean_rating_per_user": MEAN_RATING_PER_USER,
        "dataset_profile": DATASET_PROFILE,
        "rating_summary": RATING_SUMMARY,
        "star_share": STAR_SHARE,
        "movie_activity": MOVIE_ACTIVITY,
        "user_activity": USER_ACTIVITY,
        "mean_band_share": MEAN_BAND_SHARE,
        "combo_stats": COMBO_STATS,
        "combo_means": COMBO_MEANS,
        "tag_stats": TAG_STATS,
        "tag_intervals": TAG_INTERVALS,
        "tag_totals": TAG_TOTALS,
        "top_tags_share": TOP_TAGS_SHARE,
        "release_year_trend": RELEASE_YEAR_TREND,
        "weekly_trend": WEEKLY_TREND,
        "hourly_trend": HOURLY_TREND,
        "period_means": PERIOD_MEANS,
        "time_span": TIME_SPAN,
        "most_rated_title": MOST_RATED_TITLE,
        "most_active_user": MOST_ACTIVE_USER,
        "peak_year_share": PEAK_YEAR_SHARE,
        "first_rating_row": FIRST_RATING_ROW,
        "movie_summary": MOVIE_SUMMARY,
        "user_summary": USER_SUMMARY,
        "rating_histogram": RATING_HISTOGRAM,
        "mean_histogram": MEAN_HISTOGRAM,
        "log_count_histogram": LOG_COUNT_HISTOGRAM,
        "mean_model": MEAN_MODEL,
        "movie_effects": MOVIE_EFFECTS,
        "user_effects": USER_EFFECTS,
        "combo_effects": COMBO_EFFECTS,
        "tag_effects": TAG_EFFECTS,
        "year_effects": YEAR_EFFECTS,
        "week_effects": WEEK_EFFECTS,
        "hour_effects": HOUR_EFFECTS,
        "regularized_effects": REGULARIZED_EFFECTS,
        "mean_vs_regularized": MEAN_VS_REGULARIZED,
        "validate_ratings": VALIDATE_RATINGS,
        "orphan_ratings": ORPHAN_RATINGS,
        "title_conflicts": TITLE_CONFLICTS,
        "ingest_rating_lines": INGEST_RATING_LINES,
        "merge_rating_drops": MERGE_RATING_DROPS,
        "late_line_report": LATE_LINE_REPORT,
        "line_format_drift": LINE_FORMAT_DRIFT,
        "mf_predict_stored": MF_PREDICT_STORED,
        "recommend_top_movies": RECOMMEND_TOP_MOVIES,
        "approx_popular_movies": APPROX_POPULAR_MOVIES,
    }
