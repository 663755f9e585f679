"""Builders for small test datasets. All users, titles and malformed lines are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemap.functions.genres import GENRES
from tastemap.plans.ingestion import ALL_LAYOUTS

NAN, INF = float("nan"), float("inf")
NEW_YEAR_2023 = 1_672_531_200
SECONDS_PER_DAY = 86_400
MAX_ID = 2**63 - 1

_RAW_LINE_SCHEMA = pa.schema({"raw_line": pa.string()})
_RAW_BYTES_SCHEMA = pa.schema({"raw_bytes": pa.binary()})
SCHEMAS = {
    "ratings": pa.schema(
        {"user_id": "int64", "movie_id": "int64", "rating": "double", "ts": "int64"}
    ),
    "user_profiles": pa.schema(
        {
            "user_id": "int64",
            "age": "int32",
            "gender": "string",
            "occupation": "string",
            "zip_code": "string",
        }
    ),
    "movies": pa.schema(
        {"movie_id": "int64", "title": "string", "genres_str": "string"}
    ),
    "given_centers": pa.schema(
        {"center_id": "int64", "center": pa.list_(pa.float64())}
    ),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "rating_lines_tab": _RAW_LINE_SCHEMA,
    "user_lines_pipe": _RAW_LINE_SCHEMA,
    "movie_lines_pipe": _RAW_BYTES_SCHEMA,
    "rating_lines_colon": _RAW_LINE_SCHEMA,
    "user_lines_colon": _RAW_LINE_SCHEMA,
    "movie_lines_colon": _RAW_BYTES_SCHEMA,
}

# The last two values sort differently by code point than by UTF-16 code unit.
OCCUPATIONS = [
    "cook",
    "cook",
    "cook",
    "Cook",
    "cook ",
    "",
    None,
    "café",
    "café",
    "～",
    "\U0001f3ac",
]
EDGE_CASE_NUMBERS = [
    *(
        " 7 ",
        "+7",
        "007",
        "-0",
        "",
        " ",
        "7.",
        ".5",
        "3.5",
        "1e3",
        "4,5",
        "nan",
        "Infinity",
        "0x1F",
        "7d",
        "--7",
    ),
    *(
        "7\u0085",
        " 7",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 400,
    ),
]


def write_table(path, name, rows):
    schema = SCHEMAS[name]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_text_files(data_dir, tables):
    """Write each raw-line table to its corresponding text file."""
    data_dir.mkdir()
    for layout in ALL_LAYOUTS:
        lines = (
            line if isinstance(line, bytes) else line.encode()
            for (line,) in tables[layout.source]
        )
        (data_dir / layout.file_name).write_bytes(
            b"".join(line + b"\n" for line in lines)
        )
    return str(data_dir)


def make_edge_case_tables():
    """Build tables for about 70 users, covering every kind of edge-case row the input may contain."""
    rng = random.Random(7)
    user_ids = [-MAX_ID - 1, -5, 0, *range(1, 55), 2**53 + 1, MAX_ID - 1, MAX_ID]
    genders = ["F", "F", "M", "M", "f", "F ", "", None]
    users = [
        (
            user,
            rng.randint(0, 121),
            rng.choice(genders),
            rng.choice(OCCUPATIONS),
            f"0{i}",
        )
        for i, user in enumerate(user_ids)
    ]
    users += [
        (100, None, "F", "cook", None),
        (101, 30, "M", "idle", '"12'),
        (102, 31, "F", None, ""),
    ]
    users += [(user, 40, "F", "twin", "1") for user in (103, 104, 105, 106, 107, 108)]

    movies = [
        (movie, f"Film {movie}", "|".join(rng.sample(GENRES, 3)))
        for movie in range(1, 30)
    ]
    movies += [
        (30, None, None),
        (31, '"Open quote', ""),
        (32, "Amélie", " Drama | Drama|Dark Comedy||comedy|"),
        (MAX_ID, "Long " * 900, "Docudrama|\tWar"),
    ]

    def make_rating(user, first_day=-400):
        ts = NEW_YEAR_2023 + rng.randint(
            first_day * SECONDS_PER_DAY, 200 * SECONDS_PER_DAY
        )
        return user, rng.choice(movies)[0], rng.randint(2, 10) / 2, ts

    ratings = [
        make_rating(user)
        for user in [*user_ids, 100, 999]
        for _ in range(rng.randint(1, 14))
    ]
    ratings += [make_rating(106, first_day=0) for _ in range(4)]
    ratings += [(1, 1, 4.0, NEW_YEAR_2023 - SECONDS_PER_DAY)] * 250
    ratings += [
        (user, 2, 3.3, NEW_YEAR_2023 + offset)
        for user in (103, 104, 105)
        for offset in (-1, 0, 1)
    ]
    ratings += [(102, 1, value, NEW_YEAR_2023 - 5) for value in (None, NAN, INF, -INF)]
    ratings += [(107, 3, NAN, 5), (107, 3, 2.0, NEW_YEAR_2023), (108, None, 5.0, None)]
    ratings += [(2, 3, value, 0) for value in (-1.0, -0.0, 0.0, 6.0, NAN, NAN, None)]
    ratings += [
        (3, 4, 2.5, ts) for ts in (None, -1, 253_402_300_799, 253_402_300_800, MAX_ID)
    ]
    ratings += [
        (None, 5, 3.0, SECONDS_PER_DAY),
        (4, None, 1.0, SECONDS_PER_DAY),
        (4, 777, 5.0, SECONDS_PER_DAY),
        *[(None, None, None, None)] * 2,
    ]
    rng.shuffle(ratings)

    def make_vector(dim):
        return [rng.gauss(0, 0.6) for _ in range(dim)]

    duplicate_center = make_vector(27)
    centers = [
        (9, duplicate_center),
        (4, duplicate_center),
        (-3, make_vector(27)),
        (2**40, make_vector(27)),
        (6, [50.0] * 27),
        (7, make_vector(27)),
    ]
    centers += [
        (10, None),
        (11, []),
        (12, make_vector(28)),
        *((13 + i, [invalid] + make_vector(26)) for i, invalid in _INVALID_VALUES),
    ]

    embeddings = [
        (i * 3 - 20, make_vector(64), rng.choice([0, 1, -2, None])) for i in range(50)
    ]
    embeddings += [
        (200, make_vector(64), 77),
        *((201 + i, embeddings[0][1], 5) for i in range(3)),
    ]
    embeddings += [
        (300, None, 0),
        (301, make_vector(63), 0),
        *((302 + i, [invalid] + make_vector(63), 1) for i, invalid in _INVALID_VALUES),
    ]

    tables = {"ratings": ratings, "user_profiles": users, "movies": movies}
    return (
        tables
        | _to_raw_lines(tables, spoil=True)
        | {"given_centers": centers, "embeddings": embeddings}
    )


def make_duplicate_vector_tables(n_kinds):
    """Build tables with nine users and nine embeddings, each set having only ``n_kinds`` distinct vectors."""
    group_by_user = {user: user % n_kinds for user in range(9)}
    tables = {
        "ratings": [
            (user, 1, rating + group, 10)
            for user, group in group_by_user.items()
            for rating in (1.0, 4.0)
        ],
        "user_profiles": [
            (user, 20 + 7 * group, "F", "cook", "1")
            for user, group in group_by_user.items()
        ],
        "movies": [(1, "Film", "Drama")],
    }
    centers = [(1, [0.25] * 27), (2, [3.0] * 27)]
    embeddings = [
        (user, [0.1 + group] * 64, user % 2) for user, group in group_by_user.items()
    ]
    return (
        tables
        | _to_raw_lines(tables, spoil=False)
        | {"given_centers": centers, "embeddings": embeddings}
    )


_INVALID_VALUES = list(enumerate([None, NAN, INF]))


def _to_raw_lines(tables, spoil):
    """Serialize typed tables to raw lines in both dialects. ``spoil`` adds malformed and duplicate lines."""

    def format_lines(separator, rows):
        rows = [["" if value is None else str(value) for value in row] for row in rows]
        lines = [separator.join(row) for row in rows]
        if spoil:
            row = rows[5]
            lines += [
                "",
                " \t ",
                " ",
                lines[0],
                lines[0],
                "# a note",
                ";".join(row),
                '"' + lines[1],
            ]
            lines += [
                separator.join(row[:-1]),
                lines[2] + separator,
                separator * (len(row) - 1),
                ":" + lines[3],
            ]
            lines += [
                separator.join([*rows[4][:-1], "9"]),
                separator.join([row[0] + ":", *row[1:]]),
            ]
            for i, number in enumerate(EDGE_CASE_NUMBERS):
                lines.append(separator.join([number, *row[1:]]))
                lines.append(separator.join([str(500 + i), *[number] * (len(row) - 1)]))
        return lines

    def to_latin1_rows(lines):
        return [(line.encode("latin-1"),) for line in lines]

    def to_text_rows(lines):
        return [(line,) for line in lines]

    users = tables["user_profiles"]
    movies = tables["movies"]
    encoded_users = [
        (user, gender, age, occupation and len(occupation), zip_code)
        for user, age, gender, occupation, zip_code in users
    ]
    movies_with_genre_flags = [
        (
            movie,
            title,
            "01-Jan-2001",
            None,
            " x ",
            *(int(genre in (genres or "")) for genre in GENRES),
        )
        for movie, title, genres in movies
    ]
    return {
        "rating_lines_tab": to_text_rows(format_lines("\t", tables["ratings"])),
        "user_lines_pipe": to_text_rows(format_lines("|", users)),
        "movie_lines_pipe": to_latin1_rows(format_lines("|", movies_with_genre_flags)),
        "rating_lines_colon": to_text_rows(format_lines("::", tables["ratings"])),
        "user_lines_colon": to_text_rows(format_lines("::", encoded_users)),
        "movie_lines_colon": to_latin1_rows(format_lines("::", movies)),
    }
