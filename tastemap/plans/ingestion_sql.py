"""DuckDB reference queries for the jobs in ``ingestion``."""

from tastemap.plans.common_sql import GENRE_LITERALS, render_per_genre, with_ctes

_LATIN_1 = """coalesce(array_to_string(list_transform(regexp_extract_all(hex(raw_bytes), '..'),
                                                     lambda byte: chr(('0x' || byte)::INT)), ''), '')"""
_BLANK = "regexp_full_match(line, '[ \\t]*')"

_RATING_FIELDS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
_MOVIE_FIELDS = (
    "movie_id BIGINT, title TEXT, release_date TEXT, video_release_date TEXT, url TEXT"
)

# Source table of raw lines -> (expression for the line text, delimiter, schema).
_FILES = {
    "rating_lines_tab": ("raw_line", "\t", _RATING_FIELDS),
    "user_lines_pipe": (
        "raw_line",
        "|",
        "user_id BIGINT, age INT, gender TEXT, occupation TEXT, zip_code TEXT",
    ),
    "movie_lines_pipe": (
        _LATIN_1,
        "|",
        f"{_MOVIE_FIELDS}, {render_per_genre('genre_{slug} INT')}",
    ),
    "rating_lines_colon": ("raw_line", "::", _RATING_FIELDS),
    "user_lines_colon": (
        "raw_line",
        "::",
        "user_id BIGINT, gender TEXT, age INT, occupation INT, zip_code TEXT",
    ),
    "movie_lines_colon": (
        _LATIN_1,
        "::",
        "movie_id BIGINT, title TEXT, genre_list TEXT",
    ),
}


def parsed_lines(source: str) -> str:
    """Return SQL that parses every line of ``source`` into typed fields, with any parse error in ``fault``."""
    line_expr, delimiter, schema = _FILES[source]
    fields, cast_failure_checks = [], []
    for position, (name, data_type) in enumerate(
        map(str.split, schema.split(",")), start=1
    ):
        raw_field = f"pieces[{position}]"
        if data_type == "TEXT":
            fields.append(f"nullif({raw_field}, '') AS {name}")
            continue
        pattern = "[+-]?[0-9]+(\\.[0-9]+)?" if data_type == "DOUBLE" else "[+-]?[0-9]+"
        cast_expr = f"try_cast(nullif(regexp_extract({raw_field}, '^ *({pattern}) *$', 1), '') AS {data_type})"
        fields.append(f"if(isfinite({cast_expr}::DOUBLE), {cast_expr}, NULL) AS {name}")
        cast_failure_checks.append(f"({raw_field} != '' AND {name} IS NULL)")
    return f"""
        SELECT line, {", ".join(fields)},
               CASE WHEN {_BLANK} THEN 'blank'
                    WHEN len(pieces) < {len(fields)} THEN 'too_few_fields'
                    WHEN len(pieces) > {len(fields)} THEN 'too_many_fields'
                    WHEN {" OR ".join(cast_failure_checks)} THEN 'bad_number' END AS fault
        FROM (SELECT {line_expr} AS line, string_split(line, '{delimiter}') AS pieces FROM {source})"""


def _rows(source: str) -> str:
    return f"SELECT * EXCLUDE (line, fault) FROM ({parsed_lines(source)}) WHERE NOT {_BLANK}"


def deduplicated_rows(query: str, key: str) -> str:
    """Return SQL that deduplicates the rows of ``query`` and drops those with a null or conflicting ``key``."""
    return f"""
        SELECT * FROM (SELECT DISTINCT * FROM ({query})) WHERE {key} IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY {key}) = 1"""


READ_RATINGS_TAB = _rows("rating_lines_tab")
READ_USERS_PIPE = _rows("user_lines_pipe")
READ_MOVIES_PIPE = _rows("movie_lines_pipe")
READ_RATINGS_COLON = _rows("rating_lines_colon")
READ_USERS_COLON = _rows("user_lines_colon")

_LISTED_FLAGS = ", ".join(
    f"contains(coalesce(genre_list, ''), {genre})::INT AS genre_{slug}"
    for genre, slug in GENRE_LITERALS[1:]
)
READ_MOVIES_COLON = f"""
    SELECT movie_id, title, 0 AS genre_unknown, {_LISTED_FLAGS} FROM ({_rows("movie_lines_colon")})"""

NORMALIZE_MOVIES = " UNION ALL ".join(
    f"""SELECT '{dialect}' AS dialect, movie_id, title,
               list_filter([{render_per_genre("if(genre_{slug} = 1, {genre}, NULL)")}], lambda name: name IS NOT NULL)
                   AS genres
        FROM ({deduplicated_rows(query, "movie_id")})"""
    for dialect, query in (("A", READ_MOVIES_PIPE), ("B", READ_MOVIES_COLON))
)

BAD_LINE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, line AS line_text, fault, count(*) AS n_lines
        FROM ({parsed_lines(source)}) WHERE fault IS NOT NULL GROUP BY line, fault"""
    for source in _FILES
)

# One entry per file: (dialect, target table, source table, query for the parsed rows, key column).
_LOADS = (
    ("A", "ratings", "rating_lines_tab", READ_RATINGS_TAB, None),
    ("A", "users", "user_lines_pipe", READ_USERS_PIPE, "user_id"),
    ("A", "movies", "movie_lines_pipe", READ_MOVIES_PIPE, "movie_id"),
    ("B", "ratings", "rating_lines_colon", READ_RATINGS_COLON, None),
    ("B", "users", "user_lines_colon", READ_USERS_COLON, "user_id"),
    ("B", "movies", "movie_lines_colon", READ_MOVIES_COLON, "movie_id"),
)

REPEATED_ID_CHECK = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {key} AS id, count(*) AS n_rows, count(DISTINCT entry) AS n_versions
        FROM ({query}) entry WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for _, _, source, query, key in _LOADS
    if key
)

LOAD_CANONICAL_TABLES = " UNION ALL ".join(
    "("
    + with_ctes(
        f"""SELECT '{dialect}' AS dialect, '{table}' AS table_name, n_lines, n_lines - n_parsed AS n_blank,
                   n_parsed - n_distinct AS n_copies, n_distinct - n_stored AS n_set_aside, n_stored
            FROM counts""",
        parsed=query,
        counts=f"""
            SELECT (SELECT count(*) FROM {source}) AS n_lines, (SELECT count(*) FROM parsed) AS n_parsed,
                   (SELECT count(*) FROM (SELECT {"DISTINCT" if key else ""} * FROM parsed)) AS n_distinct,
                   (SELECT count(*) FROM ({deduplicated_rows("FROM parsed", key) if key else "FROM parsed"}))
                       AS n_stored""",
    )
    + ")"
    for dialect, table, source, query, key in _LOADS
)
