"""Check that training jobs meet their quality thresholds when trees are trained on binned features."""

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from modelwatch.plans import rebuild, training

SMALL_FOREST_PARAMS = {"n_estimators": 3, "max_depth": 4}


def test_model_types_trained_together_meet_metric_thresholds(
    spark, medium_data, as_large
):
    as_large(GBTClassifier, RandomForestClassifier)
    params = {
        "boosted_trees": SMALL_FOREST_PARAMS,
        "random_forest": {"n_estimators": 10, "max_depth": 6},
    }
    results_df = training.train_and_select_best(
        spark, medium_data, model_types=list(params), params=params
    )
    assert results_df.filter("accuracy >= 0.75 and roc_auc >= 0.8").count() == 2


def test_evaluation_stage_loads_boosted_trees(spark, medium_data, as_large):
    as_large(GBTClassifier)
    stages_df = rebuild.rebuild_changed_stages(
        spark, medium_data, builds=[rebuild.BuildConfig(params=SMALL_FOREST_PARAMS)]
    )
    assert stages_df.filter("stage = 'evaluation'").first().roc_auc >= 0.8


def test_forest_trained_on_core_features_is_approved(spark, medium_data, as_large):
    as_large(RandomForestClassifier)
    assert (
        training.train_forest_and_approve(
            spark, medium_data, params={"n_estimators": 30}
        )
        .first()
        .approved
    )
