import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from tabforge.operators import relational
from tabforge.operators.imputation import ConstantImputer, MedianImputer, ModeImputer
from tabforge.operators.scaling import MinMaxScaler, StandardScaler
from tabforge.plans.features import preprocessing, sampling
from tabforge.sources.schemas import UnusableInput
from tests.support import INF, NAN, collect_sorted_rows, table


def fit_transform(stage, df):
    return stage.fit(df).transform(df)


def test_selects_columns_by_name_or_type_and_filters_rows_by_value(spark):
    df = table(
        spark, [(1, "a", NAN), (2, None, 1.0)], "`serial no.` int, s string, x double"
    )
    assert relational.project_columns(df, drop=["s"]).columns == ["serial no.", "x"]
    assert relational.project_columns(df, ["x", "y"], ignore_missing=True).columns == [
        "x"
    ]
    with pytest.raises(UnusableInput, match="y"):
        relational.project_columns(df, drop=["y"])
    assert relational.select_by_type(df, "numeric", exclude=["x"]).columns == [
        "serial no."
    ]
    assert relational.select_by_type(df, "non_numeric").columns == ["s"]
    assert collect_sorted_rows(relational.drop_missing(df, ["x"])) == [(2, None, 1.0)]
    assert collect_sorted_rows(relational.filter_equals(df, "s", None)) == [
        (2, None, 1.0)
    ]


def test_constant_imputer_preserves_column_types(spark):
    df = table(spark, [(None, None, INF)], "n int, s string, x double")
    imputed_df = ConstantImputer({"n": 0, "s": "Unknown", "x": 0}).transform(df)
    assert imputed_df.dtypes == df.dtypes
    assert collect_sorted_rows(imputed_df) == [(0, "Unknown", 0.0)]


def test_median_imputer_interpolates_and_leaves_empty_columns_null(spark):
    df = table(spark, [(1, None), (2, None), (None, NAN)], "a int, b double")
    imputed_df = fit_transform(MedianImputer(["a", "b"]), df)
    assert collect_sorted_rows(imputed_df) == [(1.0, None), (1.5, None), (2.0, None)]


def test_mode_imputer_breaks_ties_by_lowest_value_and_uses_default_when_all_null(spark):
    df = table(spark, [("b", None), ("B", None), (None, None)], "s string, t string")
    assert ModeImputer(["s", "t"]).fit(df).values == {"s": "B", "t": "Unknown"}


@pytest.mark.parametrize(("scaler", "low"), [(MinMaxScaler, 0), (StandardScaler, -1)])
def test_scalers_handle_constant_missing_and_extreme_values(spark, scaler, low):
    rows = [(0.1, None, -1.7e308), (0.1, NAN, 1.7e308)] * 7
    df = table(spark, rows, "constant double, empty double, `huge.` double")
    scaled = collect_sorted_rows(fit_transform(scaler(df.columns), df).distinct())
    assert scaled == [(0, None, pytest.approx(low)), (0, None, pytest.approx(1))]


def test_values_outside_the_fitted_range_are_not_clipped(spark):
    model = MinMaxScaler(["id"], suffix="_scaled").fit(spark.range(3))
    assert collect_sorted_rows(model.transform(spark.range(4, 5))) == [(4, 2.0)]


def test_stages_compose_with_mllib(spark):
    stages = [StandardScaler(["id"]), VectorAssembler(inputCols=["id"], outputCol="v")]
    vectors = fit_transform(Pipeline(stages=stages), spark.range(2)).collect()
    assert sorted(row.v[0] for row in vectors) == [-1, 1]


def test_encoding_and_splitting_jobs_write_output_tables(spark, tiny_dir, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    codes_df = preprocessing.label_encode(spark, tiny_dir, str(tmp_path)).select(
        "genre_code"
    )
    assert collect_sorted_rows(
        read_output("genre_dictionary.parquet").select("code")
    ) == collect_sorted_rows(codes_df.distinct())
    one_hot_df = preprocessing.one_hot_top_genres(spark, tiny_dir, str(tmp_path))
    genre_cols = [
        name
        for name in read_output("genre_indicators.parquet").columns
        if "genre" in name
    ]
    assert (
        len(genre_cols) == len(one_hot_df.first().indicators)
        and "genre" not in genre_cols
    )
    preprocessing.auto_one_hot(spark, tiny_dir, str(tmp_path))
    assert "price_category_aaa" in read_output("game_ratings.parquet").columns
    split_counts_df = (
        sampling.split_random(spark, tiny_dir, str(tmp_path)).groupBy("split").count()
    )
    for split, row_count in split_counts_df.collect():
        assert read_output(f"games.parquet/split={split}").count() == row_count
