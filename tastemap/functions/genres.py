"""Genre vocabulary and conversions between free text, flag columns, bitmasks and names.

For joins, a movie's genres are encoded as an integer bitmask, ``genre_bits``, where bit ``i`` represents
``GENRES[i]``. This limits the movie side of the largest join to two fixed-width columns.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The 19 movie genres, in the same order as the movie file's flags and the preference features.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
GENRE_SLUGS = tuple(re.sub("[^a-z]", "", genre.lower()) for genre in GENRES)
FLAG_COLUMNS = tuple(f"genre_{slug}" for slug in GENRE_SLUGS)


def has_genre(slug: str) -> str:
    """Return a SQL predicate that tests the genre's bit in ``genre_bits``; null if the bitmask is null."""
    return f"genre_bits & {1 << GENRE_SLUGS.index(slug)} != 0"


def genre_bits_from_text(column: str, genres: tuple[str, ...] = GENRES) -> Column:
    """Return a bitmask of the ``genres`` whose name is an exact substring of the text, or 0 for null text."""
    terms = (
        f'if(contains({column}, r"{genre}"), {1 << GENRES.index(genre)}, 0)'
        for genre in genres
    )
    return expr(" + ".join(terms))


def genre_bits_from_flags() -> Column:
    """Return a bitmask of the genres whose flag column equals 1."""
    return expr(
        " + ".join(
            f"if({flag} = 1, {1 << bit}, 0)" for bit, flag in enumerate(FLAG_COLUMNS)
        )
    )


def genre_flags_from_bits() -> list[Column]:
    """Return one 0/1 flag column per genre; all are null where ``genre_bits`` is null."""
    return [
        expr(f"int(getbit(genre_bits, {bit})) AS {flag}")
        for bit, flag in enumerate(FLAG_COLUMNS)
    ]


def genre_names_from_bits() -> Column:
    """Decode ``genre_bits`` into an array of genre names, in vocabulary order."""
    names = (
        f'if({has_genre(slug)}, r"{genre}", NULL)'
        for genre, slug in zip(GENRES, GENRE_SLUGS)
    )
    return expr(f"array_compact(array({', '.join(names)}))")


def build_genre_structs(**templates: str) -> Column:
    """Build an array with one struct per genre, for use with ``inline``.

    Each struct has the genre name in ``genre`` plus one field per keyword argument. Each argument is
    a SQL expression template in which ``{slug}`` is replaced with the genre's column suffix.
    """
    fields = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    structs = (
        f'struct(r"{genre}" AS genre, {fields.format(slug=slug)})'
        for genre, slug in zip(GENRES, GENRE_SLUGS)
    )
    return expr(f"array({', '.join(structs)})")
