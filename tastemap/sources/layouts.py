"""File layouts for the two delimited text dialects, each with headerless rating, user and movie files."""

import re
from dataclasses import dataclass

from tastemap.functions.genres import FLAG_COLUMNS

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True, eq=False)
class FileLayout:
    """The format and schema of a delimited file.

    ``source`` identifies the file in reports and is also the name of the Parquet table in which its raw
    lines may be archived. ``fields`` maps each field, in file order, to its SQL type.
    """

    source: str
    file_name: str
    separator: str
    fields: dict[str, str]
    encoding: str = UTF_8

    @property
    def id_column(self) -> str:
        """The first field, which is the primary key of a user or movie file."""
        return next(iter(self.fields))


@dataclass(frozen=True)
class Dialect:
    """The three file layouts of a dataset format. Ids are not comparable across dialects."""

    code: str
    ratings: FileLayout
    users: FileLayout
    movies: FileLayout

    @property
    def layouts(self) -> tuple[FileLayout, FileLayout, FileLayout]:
        """The rating, user and movie layouts."""
        return self.ratings, self.users, self.movies

    @property
    def keyed(self) -> tuple[FileLayout, FileLayout]:
        """The layouts of the files whose ids should be unique."""
        return self.users, self.movies


_RATING_FIELDS = {
    "user_id": "BIGINT",
    "movie_id": "BIGINT",
    "rating": "DOUBLE",
    "ts": "BIGINT",
}

# Tab- and pipe-delimited: ages in years, occupations as text, one flag field per genre.
DIALECT_A = Dialect(
    code="A",
    ratings=FileLayout("rating_lines_tab", "u1.base", "\t", _RATING_FIELDS),
    users=FileLayout(
        "user_lines_pipe",
        "u.user",
        "|",
        {
            "user_id": "BIGINT",
            "age": "INT",
            "gender": "STRING",
            "occupation": "STRING",
            "zip_code": "STRING",
        },
    ),
    movies=FileLayout(
        "movie_lines_pipe",
        "u.item",
        "|",
        {
            "movie_id": "BIGINT",
            "title": "STRING",
            "release_date": "STRING",
            "video_release_date": "STRING",
            "url": "STRING",
            **dict.fromkeys(FLAG_COLUMNS, "INT"),
        },
        LATIN_1,
    ),
)

# Double-colon-delimited: gender before age, ages and occupations as codes, genres as a list of names.
DIALECT_B = Dialect(
    code="B",
    ratings=FileLayout("rating_lines_colon", "ratings.dat", "::", _RATING_FIELDS),
    users=FileLayout(
        "user_lines_colon",
        "users.dat",
        "::",
        {
            "user_id": "BIGINT",
            "gender": "STRING",
            "age": "INT",
            "occupation": "INT",
            "zip_code": "STRING",
        },
    ),
    movies=FileLayout(
        "movie_lines_colon",
        "movies.dat",
        "::",
        {"movie_id": "BIGINT", "title": "STRING", "genre_list": "STRING"},
        LATIN_1,
    ),
)

DIALECTS = (DIALECT_A, DIALECT_B)

# Directory names under which double-colon-delimited datasets are distributed.
DIALECT_B_FOLDERS = ("ml-1m", "ml_1m", "1m")


def infer_dialect(data_dir: str) -> Dialect:
    """Infer the dialect from the directory's basename (case-insensitive), defaulting to dialect A."""
    dir_name = re.split(r"[/\\]", str(data_dir).rstrip("/\\"))[-1]
    return DIALECT_B if dir_name.lower() in DIALECT_B_FOLDERS else DIALECT_A
