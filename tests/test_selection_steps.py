"""Steps of feature selection and model fitting that go beyond their result rows."""

from pricewatch.plans import training


def test_combined_selection_drops_collinear_features(spark, small_dir):
    found = training.combined_select(spark, small_dir).where("selected").collect()
    folds = training.selection_folds(training.train_rows(training.engineered(spark, small_dir)))
    assert sorted(r["feature"] for r in found) == sorted(training.kept_features(folds, "combined"))


def test_the_fitted_model_is_saved_with_its_feature_order(spark, small_dir):
    rows = sorted(training.fit_linear(spark, small_dir).collect(), key=lambda r: r["position"])
    model = training.price_model(training.engineered(spark, small_dir))
    assert [r["term"] for r in rows] == ["intercept", *model.features]
    assert [r["coefficient"] for r in rows] == [model.intercept, *model.coefficients]
