"""Vector codes against a plain version of the method."""

from __future__ import annotations

import math
import random

from stylepulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """Ids with code and error, and the codebooks, computed one vector at a time."""
    kept = [(row[0], [math.floor(256 * x) for x in row[1]]) for row in rows if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])]
    longest = max(len(cells) for _, cells in kept)
    width = -(-longest // parts)
    kept = sorted((vec_id, cells + [0] * (parts * width - len(cells))) for vec_id, cells in kept)
    cut = lambda cells, part: cells[part * width : (part + 1) * width]
    books = [[cut(cells, part) for _, cells in kept[:entries]] for part in range(parts)]

    def best(cells, part):
        return min((sum((a - b) ** 2 for a, b in zip(cut(cells, part), entry)), n) for n, entry in enumerate(books[part]))

    for _ in range(rounds):
        homes = [[best(cells, part)[1] for _, cells in kept] for part in range(parts)]
        for part in range(parts):
            for n in range(len(books[part])):
                held = [cut(cells, part) for home, (_, cells) in zip(homes[part], kept) if home == n]
                if held:
                    books[part][n] = [math.floor(sum(column) / len(held)) for column in zip(*held)]
    coded = [(vec_id, bytes(best(cells, part)[1] for part in range(parts)), sum(best(cells, part)[0] for part in range(parts))) for vec_id, cells in kept]
    return sorted(coded), books


def test_codes_match_the_plain_method(spark):
    chosen = random.Random(3)
    rows = [(n, [chosen.gauss(n % 5 / 4, 0.3) for _ in range(8)], n % 3 or None, "own") for n in range(400)]
    # Many equal vectors, ties between equal entries, rows that repeat an id, and vectors that can't be used.
    rows += [(1000 + n, [0.25] * 8, 7, None) for n in range(300)] + [(-2, [0.25] * 8, 7, None), (-1, [0.25] * 8, 7, None), (5, rows[5][1], 7, None)]
    rows += [(2000, None, 1, None), (2001, [1.0, None] * 4, 1, None), (2002, [math.nan] * 8, 1, None), (2003, [math.inf] + [0.0] * 7, 1, None), (2004, [0.5, -0.5], 1, None), (2005, [], 1, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for rounds in (1, 3):
        found, books = vector_codes.compress(table, parts=4, entries=16, rounds=rounds)
        expected, plain_books = _plain(spark.createDataFrame(rows, SCHEMA).collect(), 4, 16, rounds)
        assert sorted((row.vec_id, bytes(row.code), row.error) for row in found.collect()) == expected
        assert books.tolist() == plain_books


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 3, None, None), (2, [1e30] * 3, None, None)], SCHEMA)
    found, books = vector_codes.compress(few, parts=2, entries=64)
    assert [(row.vec_id, bytes(row.code), row.error) for row in found.orderBy("vec_id").collect()] == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    found, books = vector_codes.compress(few.where("vec_id > 5"))
    assert found.count() == 0 and books.size == 0


def test_embeddings_get_label_errors_and_one_checksum(spark, tiny_dir):
    rows = vector_codes.compressed_embeddings(spark, tiny_dir).collect()
    assert all(len(row.code) == 32 for row in rows) and len({row.codebooks_sha256 for row in rows}) == 1
    assert sum(row.error for row in rows) == sum({row.label_error for row in rows})
