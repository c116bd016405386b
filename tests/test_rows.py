"""Test row filtering, column selection, sampling and export validation."""

import pytest

from cohortwise.operators import rows, sampling
from cohortwise.plans import reports
from cohortwise.queries import exports
from cohortwise.runtime import create_local_dataframe
from tests.tables import to_pandas


@pytest.fixture(scope="module")
def table(spark):
    values = [
        (1, "Y", "2", 2, 0.1),
        (2, "y", "2.0", 2**53 + 1, 2.0),
        (3, "N", "x", 2**53, None),
        (4, None, "a='b'", None, 2.5),
    ]
    return spark.createDataFrame(
        values, "id int, insp_flag string, text string, whole bigint, single float"
    )


def _collect_sorted_ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


@pytest.mark.parametrize(
    ("text", "kept"),
    [
        ("INSP_FLAG = y", [1, 2]),
        ("text=2", [1, 2]),
        ("text=X", []),
        ("text=a='b'", [4]),
        ("whole=2.0", [1]),
        ("whole=2.5", []),
        ("whole=1e400", []),
        ("whole=9007199254740993", [2]),
        ("single=0.1", [1]),
    ],
)
def test_filter_compares_values_as_flag_number_or_string(table, text, kept):
    assert _collect_sorted_ids(rows.apply_filters(table, [text])) == kept


def test_invalid_filters_warn_by_default_and_raise_in_strict_mode(table):
    with pytest.warns(rows.SkippedSettingWarning) as caught:
        assert _collect_sorted_ids(
            rows.apply_filters(table, ["branch=North", "active"])
        ) == [1, 2, 3, 4]
    assert [warning.category for warning in caught].count(
        rows.SkippedSettingWarning
    ) == 2
    with pytest.raises(ValueError, match="unknown column"):
        rows.apply_filters(table, ["branch=North"], strict=True)


@pytest.mark.filterwarnings("ignore::cohortwise.operators.rows.SkippedSettingWarning")
def test_filters_are_pushed_down_to_parquet_scan(spark, book_dir, capsys):
    exports.filter_customers(spark, book_dir).explain("formatted")
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    for predicate in (
        "EqualTo(customer_portfolio,MID)",
        "In(active_customer",
        "EqualTo(num_cross_sold_ly,2)",
    ):
        assert predicate in pushed_filters


def test_excluding_flagged_rows_keeps_nulls(table):
    assert _collect_sorted_ids(rows.exclude_flagged(table)) == [3, 4]
    assert _collect_sorted_ids(rows.exclude_flagged(table.drop("insp_flag"))) == [
        1,
        2,
        3,
        4,
    ]


def _compute_quotas(
    spark, sizes: dict[int, int], test_fraction: float
) -> dict[int, int]:
    sizes_df = create_local_dataframe(spark, sizes.items(), "cluster int, size bigint")
    return dict(sampling.allocate_test_quotas(sizes_df, test_fraction).collect())


def test_quotas_use_largest_remainder_and_break_ties_by_lowest_cluster_id(spark):
    assert _compute_quotas(spark, {0: 5, 1: 5, 2: 1}, 0.25) == {0: 2, 1: 1, 2: 0}
    assert _compute_quotas(spark, {7: 1}, 0.25) == {7: 1}
    assert _compute_quotas(spark, {0: 10**13, 1: 30}, 0.1) == {0: 10**12, 1: 3}


def test_stratified_split_meets_cluster_quotas(spark, book, book_dir):
    split = to_pandas(exports.stratified_split(spark, book_dir))
    assert len(split) == book.members().where("cluster != -1").count()
    test_counts = (split["split"] == "test").groupby(split["cluster"]).sum().to_dict()
    assert test_counts == _compute_quotas(
        spark, split["cluster"].value_counts().to_dict(), 0.25
    )


def test_stratified_split_is_uniform_and_independent_of_partitioning(spark):
    members = spark.range(60_000).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id % 7)) AS cluster"
    )
    first, second = (
        to_pandas(sampling.stratified_split(df, ["id"]))
        for df in (members, members.repartition(7))
    )
    assert first.equals(second)
    is_test = first["split"] == "test"
    assert is_test.sum() == 15_000
    assert is_test.groupby(first["id"] // 6000).mean().between(0.23, 0.27).all()


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    ids_df = spark.range(20_000)
    first, second = (
        _collect_sorted_ids(sampling.sample_exact(df, 5000, ["id"], 42))
        for df in (ids_df, ids_df.repartition(5))
    )
    assert first == second and len(set(first)) == 5000
    assert 2350 < sum(key < 10_000 for key in first) < 2650
    assert first != _collect_sorted_ids(sampling.sample_exact(ids_df, 5000, ["id"], 43))


def test_scatter_sample_caps_cltv_at_sample_p99(book, sql):
    sample = to_pandas(reports.scatter_sample(book.members(), size=200)).set_index(
        "customer_id"
    )
    customers_with_cltv = sql(
        "FROM customer_export WHERE isfinite(actual_cltv)"
    ).set_index("customer_id")
    cltv = customers_with_cltv["actual_cltv"].reindex(sample.index)
    assert len(sample) == 200
    assert (
        exports.scatter_sample(book.spark, book.folder).count()
        == book.members().count()
    )
    assert sample["cltv_capped"].tolist() == pytest.approx(
        cltv.clip(upper=cltv.quantile(0.99)).tolist(), nan_ok=True
    )
