"""What drives the valuation error: the analysis's questions answered on the cleaned property rows.

Each job cleans the properties once, as a written table, and answers all its
questions, measures or classes together instead of one job each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import col
from tablelab.functions.pvalues import student_t_two_sided
from tablelab.operators import distributions, profile, segmentation, stats
from tablelab.operators.regression import LinearFit, fit_linear
from tablelab.operators.relational import rename_columns
from tablelab.plans.properties import split_properties, wrangle_properties
from tablelab.sources.storage import new_table_path, write_new_table, write_table, write_with

TARGET = "logerror"
CLASS = "county"
MEASURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt",
            "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount"]
VIEW_MEASURES = ["bedroomcnt", "calculatedfinishedsquarefeet", "logerror", "taxvaluedollarcnt"]
MANY_BATHS = "bathroomcnt > 4"
# Questions that compare the error of two groups of homes, x and y, as SQL conditions.
COMPARISONS = {
    1: ("county = 'Los_Angeles'", "county = 'Orange'"),
    2: ("county = 'Los_Angeles'", "county = 'Ventura'"),
    3: ("county = 'Orange'", "county = 'Ventura'"),
    5: ("bathroomcnt <= 4", MANY_BATHS),
}
# The question whether the error rises with the property's value.
VALUE_QUESTION, VALUE = 4, "taxvaluedollarcnt"
SIGNIFICANT = 0.05
PLACE_AND_AGE = ["latitude", "longitude", "yearbuilt"]
PREDICTORS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt", "taxvaluedollarcnt"]


def _flag() -> Column:
    return F.coalesce(F.expr(MANY_BATHS), F.lit(False)).cast("int")


def answer_questions(cleaned: DataFrame) -> DataFrame:
    """One row per question: the test's statistic and its p-values for a difference, a smaller and a larger x.

    The comparisons are U tests; the question on value is a rank correlation, whose
    p_greater speaks for a rising error. Without an answer (an empty group, a
    constant column) the statistic and p-values are null.
    """
    sides = [F.struct(F.lit(q).alias("question"), F.expr(f"CASE WHEN {x} THEN 0 WHEN {y} THEN 1 END").alias("side")) for q, (x, y) in COMPARISONS.items()]
    compared = stats.u_tests(cleaned.select(TARGET, F.explode(F.array(*sides)).alias("s")).select(TARGET, "s.*"), TARGET, "side", ["question"])
    compared = compared.select("question", "n_x", "n_y", F.when(F.col("p_value").isNotNull(), F.col("u")).alias("statistic"), "p_value", "p_less", "p_greater")
    towards, away = F.col("p_value") / 2, 1 - F.col("p_value") / 2
    rising = stats.spearman(cleaned, VALUE, TARGET).select(
        F.lit(VALUE_QUESTION).alias("question"), F.col("n").alias("n_x"), F.col("n").alias("n_y"), F.col("rho").alias("statistic"), "p_value",
        F.when(F.col("rho") < 0, towards).otherwise(away).alias("p_less"), F.when(F.col("rho") < 0, away).otherwise(towards).alias("p_greater"))
    questions = cleaned.sparkSession.createDataFrame([(q,) for q in sorted([*COMPARISONS, VALUE_QUESTION])], "question int")
    return questions.join(compared.unionByName(rising), "question", "left").fillna(0, ["n_x", "n_y"])


def logerror_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the error differ between counties, rise with value, or differ for homes with many bathrooms?"""
    return answer_questions(wrangle_properties(spark, data_dir))


def errors_by(cleaned: DataFrame, by: str) -> DataFrame:
    """Each group's mean error against the mean of all rows, by a t test.

    t and p_value are null for a single row or equal errors; the finding is then ``none``.
    """
    overall = F.lit(cleaned.agg(F.avg(TARGET)).first()[0]).cast("double")
    groups = cleaned.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean_logerror"),
                                     F.stddev_samp(TARGET).alias("s"), (F.min(TARGET) < F.max(TARGET)).alias("varies"))
    t = F.when(F.col("varies"), (F.col("mean_logerror") - overall) / (F.col("s") / F.sqrt(F.col("n").cast("double"))))
    tested = groups.withColumn("t", t).withColumn("p_value", student_t_two_sided(F.col("t"), F.col("n") - 1))
    finding = F.when(F.col("p_value") < SIGNIFICANT, F.when(F.col("t") > 0, "higher").otherwise("lower")).otherwise("none")
    return tested.select(by, "n", "mean_logerror", overall.alias("overall_mean"), "t", "p_value", finding.alias("finding"))


def zip_logerror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip codes whose mean error lies significantly above or below the overall mean."""
    return errors_by(wrangle_properties(spark, data_dir), "regionidzip")


def segment_properties(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Groups of homes alike in place and age, and whether their mean error is significantly off the overall mean.

    The group of every home is written beside them."""
    seg = segmentation.segment(wrangle_properties(spark, data_dir), PLACE_AND_AGE, k)
    homes = write_new_table(seg.rows.drop("cluster_label", *seg.fit.features), "property_segments")
    tested = errors_by(homes, "cluster")
    rows = tested.join(seg.centres_original(), "cluster").select("cluster", "n", *PLACE_AND_AGE, *tested.columns[2:])
    return write_with(rows, "segment_properties", homes=lambda _: homes)


def predict_errors(split: DataFrame) -> tuple[DataFrame, LinearFit]:
    """The error that a linear fit of the train part expects for the homes of all parts, and the fit."""
    fit = fit_linear(split.where("split = 'train'"), TARGET, PREDICTORS)
    return split.select("parcelid", "split", *PREDICTORS, TARGET, fit.predict().alias("predicted")), fit


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Root mean squared error of each part: of the prediction, and of always expecting the mean of the train part."""
    mean = F.lit(predicted.where("split = 'train'").agg(F.avg(TARGET)).first()[0]).cast("double")
    root = lambda guess: F.sqrt(F.avg(F.pow(F.col(TARGET) - guess, 2)))
    return predicted.groupBy("split").agg(root(F.col("predicted")).alias("rmse"), root(mean).alias("rmse_of_mean"))


def predict_logerror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Can the valuation error be predicted from a home's measures?

    The coefficients and each part's errors are written beside the predictions."""
    split = write_new_table(split_properties(spark, data_dir), "split_properties")
    predicted, fit = predict_errors(split)
    return write_with(predicted, "predict_logerror", coefficients=lambda _: fit.to_frame(spark), errors=prediction_errors)


def summarise_measures(cleaned: DataFrame) -> DataFrame:
    """Summary of each measure in each county, beside its overall mean and its rank correlation with the error."""
    longf = rename_columns(profile.long_values(cleaned, MEASURES, keep=[CLASS, TARGET]), {"column_name": "measure"})
    summary = profile.summaries(longf, ["measure", CLASS])
    overall = longf.groupBy("measure").agg(F.avg("value").alias("overall_mean"))
    related = stats.spearman(longf, "value", TARGET, ["measure"]).drop("n")
    return summary.join(overall, "measure").join(related, "measure", "left")


def with_row_key(df: DataFrame) -> DataFrame:
    """``_row``: a hash of the whole row, by which rows are drawn at random."""
    return df.withColumn("_row", F.xxhash64(*map(col, df.columns)))


def bivariate_quant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure by county and against the error. The tables behind its charts are
    written beside the summary: letter values, individual values and joint distributions."""
    cleaned, folder = wrangle_properties(spark, data_dir), new_table_path(spark, "bivariate_quant")
    write_table(distributions.letter_values_long(cleaned, MEASURES, CLASS), f"{folder}/letter_values")
    values = profile.long_values(with_row_key(cleaned), MEASURES, keep=["_row", CLASS])
    write_table(distributions.swarm_points(values, "value", ["column_name", CLASS], "_row").drop("_row"), f"{folder}/individual_values")
    write_table(distributions.pair_grid(cleaned, MEASURES, CLASS, bins=20, against=TARGET), f"{folder}/joint_distributions")
    return write_table(summarise_measures(cleaned), f"{folder}/summary")


def compare_flag(cleaned: DataFrame) -> DataFrame:
    """Homes with many bathrooms (flag 1) and others by county: observed and expected
    numbers and shares, with the tests of the flag against county and error on every row."""
    flagged = cleaned.withColumn("flag", _flag())
    cells = write_new_table(stats.contingency_cells(flagged, "flag", CLASS), "flag_cells")
    chi2 = stats.chi2_from_cells(cells, "flag", CLASS).first()
    u = stats.mann_whitney(flagged, TARGET, "flag").first()
    tested = u is not None and u.p_value is not None
    by_county = cells.groupBy(CLASS).agg(F.sum("observed").alias("in_county"))
    by_flag = cells.groupBy("flag").agg(F.sum("observed").alias("with_flag"))
    return cells.join(by_county, CLASS).join(by_flag, "flag").select(
        "flag", CLASS, "observed", "expected", (F.col("observed") / F.col("in_county")).alias("share"), (F.col("with_flag") / F.col("_n")).alias("overall_share"),
        F.lit(chi2.chi2).cast("double").alias("chi2"), F.lit(chi2.p_value).cast("double").alias("chi2_p"), F.lit(chi2.dof).cast("int").alias("dof"),
        F.lit(u.u if tested else None).cast("double").alias("u"), F.lit(u.p_value if tested else None).cast("double").alias("u_p"))


def bivariate_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are homes with many bathrooms spread evenly over the counties, and is their error different?"""
    return compare_flag(wrangle_properties(spark, data_dir))


def class_flag_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves of measures by county and bathroom flag, for split violin plots.
    Individual values for the swarm plots are written beside them."""
    flagged, folder = wrangle_properties(spark, data_dir).withColumn("flag", _flag()), new_table_path(spark, "class_flag_views")
    values = rename_columns(profile.long_values(with_row_key(flagged), VIEW_MEASURES, keep=["_row", CLASS, "flag"]), {"column_name": "measure"})
    write_table(distributions.swarm_points(values, "value", ["measure", CLASS, "flag"], "_row").drop("_row"), f"{folder}/individual_values")
    curves = rename_columns(distributions.density_by_group(flagged, VIEW_MEASURES, [CLASS, "flag"]), {"measurement": "measure"})
    return write_table(curves, f"{folder}/densities")
