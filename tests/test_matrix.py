"""Test indexing, CSR conversion, matrix I/O, products and similarities on hand-checked matrices."""

import random
from pathlib import Path

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import (
    START_TIME,
    make_cells_df,
    make_df,
    hours_after_start,
    make_weekly_scores,
    write_tables,
)
from tunemill.operators import matrix, ratings, similarity
from tunemill.operators.ordering import number_rows
from tunemill.plans import matrices
from tunemill.sources import matrix_files
from tunemill.sources.matrix_files import Shape
from tunemill.sources.outputs import Outputs

# (user, song, score) triples for three users and five songs, and a small matrix with hand-checked products.
TRIPLES = [
    (123, 111, 100),
    (123, 555, 30),
    (456, 222, 50),
    (456, 444, 20),
    (789, 111, 20),
    (789, 333, 40),
]
SMALL_MATRIX = np.array(
    [[1, 0, 3, 0, 0], [0, 0, 2, 0, 4], [0, 0, 0, 0, 5], [9, 0, 0, 0, 2]]
)

COORDINATES_SCHEMA = "row_ix bigint, col_ix bigint, score int"


def get_nonzero_entries(dense):
    return [
        (int(row), int(col), int(dense[row, col])) for row, col in np.argwhere(dense)
    ]


@pytest.mark.parametrize(
    ("number", "col_ixs"),
    [
        (matrix.index_by_id, [[0, 4], [1, 3], [0, 2]]),
        (lambda df: matrix.index_by_appearance(df, ["id"]), [[0, 1], [2, 3], [0, 4]]),
    ],
    ids=["by_id", "by_appearance"],
)
def test_builds_csr_rows_for_three_users(spark, number, col_ixs):
    relation_df = make_df(spark, "user_song_relation", make_weekly_scores(TRIPLES))
    index = number(relation_df)
    assert index.sizes == {"user": 3, "song": 5}
    csr_df = matrix.merge_row_segments(
        matrix.coo_to_csr(matrix.to_cells(relation_df, index.rows), n_rows=3)
    )
    assert_same_rows(
        csr_df,
        zip(range(3), col_ixs, [[100, 30], [50, 20], [20, 40]], [0, 2, 4], [2, 4, 6]),
    )


def test_current_ratings_keeps_latest_score_and_drops_rating_if_zero(spark):
    scores = [
        (1, 10, hours_after_start(1)),
        (1, 20, hours_after_start(2)),
        (1, 15, hours_after_start(2)),
        (1, 99, None),
        (2, 5, START_TIME),
        (2, 0, hours_after_start(1)),
        (3, 7, None),
    ]
    relation_df = make_df(
        spark,
        "user_song_relation",
        [
            (row_id, 1, song, "last_week", *rest)
            for row_id, (song, *rest) in enumerate(scores)
        ],
    )
    assert_same_rows(ratings.current_ratings(relation_df), [(1, 1, 20), (1, 3, 7)])


def test_row_numbers_are_contiguous_across_partitions(spark, like_a_cluster):
    values = random.Random(0).sample(range(-(2**61), 2**61), 3000)
    rows = [("odd" if value % 2 else "even", value) for value in values]
    numbered = number_rows(
        make_df(spark, "kind string, value bigint", rows), ["value"], kind="kind"
    )
    expected = [
        (*row, ix)
        for kind in ("odd", "even")
        for ix, row in enumerate(sorted(row for row in rows if row[0] == kind))
    ]
    assert_same_rows(numbered.rows, expected)


def test_long_rows_are_segmented_and_round_trip_through_files(
    spark, tmp_path, like_a_cluster
):
    dense = np.random.default_rng(0).integers(-1, 2, size=(12, 40))
    dense[[0, 5, 6, 11]] = 0
    shape = Shape(*dense.shape, len(get_nonzero_entries(dense)))
    segments_df = matrix.coo_to_csr(
        make_df(spark, COORDINATES_SCHEMA, get_nonzero_entries(dense)),
        shape.n_rows,
        segment_cells=7,
    )
    matrix_files.save_compressed_rows(segments_df, shape, str(tmp_path))

    loaded_df, loaded_shape = matrix_files.load_compressed_rows(spark, str(tmp_path))
    assert loaded_shape == shape
    assert max(len(row.scores) for row in loaded_df.collect()) == 7
    assert_same_rows(matrix.csr_to_coo(loaded_df), get_nonzero_entries(dense))
    indptr = [0, *np.count_nonzero(dense, axis=1).cumsum().tolist()]
    expected = [
        (ix, row.nonzero()[0].tolist(), row[row != 0].tolist(), *indptr[ix : ix + 2])
        for ix, row in enumerate(dense)
    ]
    assert_same_rows(matrix.merge_row_segments(loaded_df), expected)


def test_matrix_market_parts_concatenate_and_keep_entry_equal_to_size_line(
    spark, tmp_path
):
    triples = [(0, 0, -5), (1, 0, 4), (1, 1, 3)]
    shape = Shape(2, 2, 3)
    matrix_files.save_matrix_market(
        make_df(spark, COORDINATES_SCHEMA, triples).repartition(3),
        shape,
        str(tmp_path / "parts"),
    )
    text = "".join(
        part.read_text() for part in sorted((tmp_path / "parts").glob("part-*"))
    )
    assert text.splitlines()[:2] == [
        "%%MatrixMarket matrix coordinate integer general",
        "2 2 3",
    ]
    assert sorted(text.splitlines()[2:]) == ["1 1 -5", "2 1 4", "2 2 3"]

    (tmp_path / "whole.mtx").write_text(
        text.replace("general\n", "general\n% a remark\n\n").replace(
            "2 1 4", " 2\t1  4"
        )
    )
    for path in ("parts", "whole.mtx"):
        loaded_df, loaded_shape = matrix_files.load_matrix_market(
            spark, str(tmp_path / path)
        )
        assert loaded_shape == shape
        assert_same_rows(loaded_df, triples)


def test_csv_preserves_nulls_and_large_ids(spark, tmp_path):
    triples = [(None, None, None), (2**63 - 1, None, 0), (1, 2, 3), (1, 2, 4)]
    data_dir = write_tables(
        tmp_path / "in", user_song_relation=make_weekly_scores(triples * 2)
    )
    matrices.song_user_matrix_build(spark, data_dir, tmp_path / "out")

    outputs = Outputs(spark, tmp_path / "out")
    csv_dir = outputs.versions("triples_csv").latest_folder()
    assert {
        part.read_text().splitlines()[0] for part in Path(csv_dir).glob("part-*")
    } == {"user_id,song_id,score"}
    assert_same_rows(matrix_files.load_triples_csv(spark, csv_dir), triples)
    assert outputs.last_report("song_user_matrix_build") == {"n_songs": 1, "n_users": 1}


def test_euclidean_similarity_returns_only_overlapping_row_pairs(spark):
    result_df = similarity.euclidean(
        make_cells_df(spark, get_nonzero_entries(SMALL_MATRIX))
    ).drop("n_shared")
    assert_same_rows(
        result_df,
        [(0, 1, 0.5), (0, 3, 1 / 9), (1, 2, 0.5), (1, 3, 1 / 3), (2, 3, 0.25)],
    )


def test_sparse_products_match_dense_products(spark):
    right_matrix = np.random.default_rng(1).integers(0, 3, size=(5, 7))
    left_df = make_cells_df(spark, get_nonzero_entries(SMALL_MATRIX))
    assert_same_rows(
        similarity.gram_matrix(left_df),
        get_nonzero_entries(SMALL_MATRIX @ SMALL_MATRIX.T),
    )
    assert_same_rows(
        similarity.multiply(
            left_df, make_cells_df(spark, get_nonzero_entries(right_matrix))
        ).drop("n_terms"),
        get_nonzero_entries(SMALL_MATRIX @ right_matrix),
    )


def test_pearson_is_zero_without_variance(spark):
    dense = np.array([[5, 5, 0], [3, 4, 0], [8, 2, 0], [0, 9, 1]])
    actual = {
        (row.a, row.b): row.similarity
        for row in similarity.pearson(
            make_cells_df(spark, get_nonzero_entries(dense))
        ).collect()
    }
    assert actual == {(0, 1): 0, (0, 2): 0, (0, 3): 0, (1, 2): -1, (1, 3): 0, (2, 3): 0}
