from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from reelwright.functions.arrays import sigmoid
from reelwright.models import training, training_tasks
from reelwright.models.factors import FactorLearner, FactorModel, FactorSettings
from reelwright.models.learner import Shard, init_random_rows
from reelwright.models.neural import RATING_LEARNER, NeuralLearner, score_all
from reelwright.models.recurrent import RecurrentLearner, RecurrentModel
from reelwright.models.training import Trainer
from reelwright.operators.evaluation import rating_errors
from reelwright.operators.sequences import sequence_steps
from reelwright.plans.inputs import InputTables
from reelwright.runtime.array_files import mounted_path, resolve_shared_dir
from reelwright.runtime.scratch import materialize
from tests.support import folder_bytes, make_df, rows_of

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, fold int"


def low_rank_ratings() -> list[tuple]:
    """Generate ratings from two latent factors. One user has a third of the rows, and user IDs differ only in high bits."""
    rng = np.random.default_rng(0)
    user_factors = rng.normal(0, 0.8, (300, 2))
    movie_factors = rng.normal(0, 0.8, (6000, 2))
    pairs = [
        (user, movie)
        for user in range(1, 300)
        for movie in rng.choice(100, 40, replace=False).tolist()
    ]
    pairs += [(0, movie) for movie in range(100, 6000)]
    ratings = np.clip(
        [3 + user_factors[user] @ movie_factors[movie] for user, movie in pairs], 0.5, 5
    ).tolist()
    return [
        (user << 32, movie, rating, user and int(rng.integers(5)))
        for (user, movie), rating in zip(pairs, ratings)
    ]


def numerical_gradient(loss_fn, params: np.ndarray) -> np.ndarray:
    gradient = np.zeros_like(params)
    for index in np.ndindex(params.shape):
        original = params[index]
        params[index] = original + 1e-6
        loss_plus = loss_fn()
        params[index] = original - 1e-6
        gradient[index], params[index] = (loss_plus - loss_fn()) / 2e-6, original
    return gradient


def test_initial_weights_are_deterministic_per_id():
    weights_a, weights_b = (
        init_random_rows(1, "user", np.array(ids), 4000, 0.1)
        for ids in ([-5, 2**40], [2**40, 0])
    )
    assert np.array_equal(weights_a[1], weights_b[0])
    assert weights_a.std() == pytest.approx(0.1, rel=0.05)
    assert abs(np.corrcoef(weights_a)[0, 1]) < 0.1


def test_factors_are_recovered_regardless_of_row_order(spark):
    rows = low_rank_ratings()
    dfs = [
        materialize(make_df(spark, RATINGS_SCHEMA, ordered_rows).repartition(n))
        for ordered_rows, n in ((rows, 1), (rows[::-1], 5))
    ]
    models = [
        FactorModel.fit(df.filter("fold != 1"), FactorSettings(8, 15, 0.02))
        for df in dfs
    ]
    assert rows_of(models[0].users) == rows_of(models[1].users)

    test = dfs[0].filter("fold = 1")
    rating_stddev = test.selectExpr("stddev(rating)").first()[0]
    assert rating_errors(models[0].predict(test)).first().rmse < 0.5 * rating_stddev
    cold_start_pairs = make_df(spark, "user_id bigint, movie_id bigint", [(1, -1)])
    assert rows_of(models[0].predict(cold_start_pairs)) == [
        (1, -1, False, models[0].mean_rating)
    ]


def test_factor_model_is_independent_of_shard_count(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    train = ratings.filter("fold != 1")
    test = ratings.filter("fold = 1")
    few_shard_model, many_shard_model = (
        FactorModel.fit(train, FactorSettings(8, 5, 0.02), shard_ratings=size)
        for size in (10**6, 240)
    )
    assert train.count() / 240 > 64
    errors = [
        rating_errors(model.predict(test)).first().rmse
        for model in (few_shard_model, many_shard_model)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=1e-4)
    assert np.allclose(
        *(
            [vector for _, vector in rows_of(model.movies)]
            for model in (few_shard_model, many_shard_model)
        ),
        atol=1e-3,
    )


def test_neural_model_convergence_matches_on_8_and_48_shards(spark, medium_dir):
    held_out_expr = "pmod(xxhash64(user_id, movie_id), 5) = 0 AS is_held_out"
    ratings = InputTables(spark, medium_dir).ratings
    examples = materialize(
        ratings.selectExpr(
            "user_id",
            "movie_id",
            "float((rating - 0.5) / 4.5) AS target",
            held_out_expr,
        )
    )
    n_examples, n_held_out = examples.selectExpr(
        "count(*)", "count_if(is_held_out)"
    ).first()

    def compute_rmse_curve(n_shards: int) -> list[float]:
        trainer = Trainer(
            examples,
            [RATING_LEARNER],
            "user_id",
            shard_examples=n_examples // n_shards + 1,
        )
        return [
            (sums["held_out_squares"] / n_held_out) ** 0.5
            for sums in trainer.learning_curves([3, 6]).values()
        ]

    baseline_curve = compute_rmse_curve(8)
    assert max(baseline_curve) < 0.8 and compute_rmse_curve(48) == pytest.approx(
        baseline_curve, rel=0.01
    )


def test_recurrent_model_log_loss_matches_on_8_and_48_shards(spark, medium_dir):
    steps = materialize(sequence_steps(InputTables(spark, medium_dir).ratings))
    train = steps.filter("place < seq_length").selectExpr(
        "* EXCEPT (seq_length)", "seq_length - 1 AS seq_length"
    )
    movies = steps.select("movie_id").distinct()
    n_samples = train.filter("place > 1").count()

    def compute_log_loss(n_shards: int) -> float:
        model = RecurrentModel.fit(
            train, movies, RecurrentLearner(32, 48, 1), 3, 2, n_samples // n_shards + 1
        )
        predictions = model.next_movies(train, seen=train.limit(0), n=1000)
        held_out_predictions = predictions.join(
            steps.filter("place = seq_length"), ["user_id", "movie_id"]
        )
        return held_out_predictions.selectExpr("avg(-ln(probability))").first()[0]

    assert compute_log_loss(48) == pytest.approx(compute_log_loss(8), rel=0.002)


def test_grid_search_splits_examples_across_shards(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    trainer = Trainer(
        ratings,
        [FactorLearner(2, 0.1, 3.0, seed) for seed in range(27)],
        group="user_id",
    )
    assert (
        max(size for _, size in rows_of(trainer.examples.groupBy("shard").count()))
        < 0.6 * ratings.count()
    )


def test_early_stopping_returns_best_epoch_and_deletes_other_checkpoints(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    scratch_dir = Path(mounted_path(resolve_shared_dir(spark, "probe"))).parent
    existing_paths = set(scratch_dir.glob("weights-*"))
    losses = iter([5.0, 6.0, 3.0, 2.95, 4.0, 0.0])
    trainer = Trainer(
        ratings, [FactorLearner(2, 0.1, 3.0, seed=1, held_out_fold=1)], group="user_id"
    )
    best_weights, history = trainer.fit_until_stalled(
        lambda _: next(losses), max_passes=50, patience=2, min_gain=0.1
    )
    assert (best_weights.n_passes, [epoch.improved for epoch in history]) == (
        3,
        [True, False, True, False, False],
    )
    assert [
        path.name for path in set(scratch_dir.glob("weights-*")) - existing_paths
    ] == [Path(best_weights.folder.path).name]


def test_skewed_user_is_split_across_shards(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    trainer = Trainer(
        ratings,
        [FactorLearner(2, 0.1, 3.0, seed=1)],
        group="user_id",
        shard_examples=2000,
    )
    shard_sizes = [
        size for _, size in rows_of(trainer.examples.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == ratings.count()
    assert max(shard_sizes) < 1.5 * 2000


def test_learning_curves_match_fitted_model_across_shards(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    trainer = Trainer(
        ratings, [FactorLearner(4, 0.05, 3.0, seed=1, held_out_fold=1)], group="user_id"
    )
    weights = trainer.fit(4)
    model = FactorModel(
        *weights.tables(user="user_id", movie="movie_id"), 3.0, {"factors": 4}
    )
    errors = rating_errors(model.predict(ratings.filter("fold = 1"))).first()
    curves = trainer.learning_curves([2, 4])
    assert curves[0, 4]["n"] == errors.n_pairs
    assert curves[0, 4]["absolute"] / errors.n_pairs == pytest.approx(
        errors.mae, rel=1e-5
    )
    assert curves[0, 4]["squared"] < curves[0, 2]["squared"]


def test_tree_aggregation_of_updates_matches_direct_aggregation(spark, monkeypatch):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    learners = [
        FactorLearner(factors, 0.05, 3.0, seed=1, held_out_fold=1) for factors in (2, 5)
    ]
    trainer = Trainer(ratings, learners, group="user_id", shard_examples=3600)
    direct_curves = trainer.learning_curves([1, 2])
    monkeypatch.setattr(training, "MAX_FAN_IN", 2)
    tree_curves = trainer.learning_curves([1, 2])
    assert len(direct_curves) == 4
    assert tree_curves == {
        run: pytest.approx(metrics, rel=1e-5) for run, metrics in direct_curves.items()
    }


@pytest.mark.parametrize("loss", ["cross_entropy", "squared"])
def test_neural_gradients_match_finite_differences(loss):
    learner = replace(
        NeuralLearner(loss, 3, 5, 4),
        user_decay=0.0,
        movie_decay=0.0,
        embedding_rate=1.0,
    )
    rng = np.random.default_rng(0)
    layers, gradients = (
        learner.layout.views(rng.normal(0, 0.6, learner.layout.zeros().shape))
        for _ in range(2)
    )
    users = rng.normal(size=(6, 3))
    movies = rng.normal(size=(6, 3))
    targets = rng.random(6)

    def compute_logits() -> np.ndarray:
        hidden = np.hstack([users, movies])
        for name in ("first", "second"):
            hidden = np.maximum(hidden @ layers[name] + layers[f"{name}_bias"], 0)
        return (hidden @ layers["output"] + layers["output_bias"])[:, 0]

    def compute_loss() -> float:
        if loss == "squared":
            return 2 * np.square(sigmoid(compute_logits()) - targets).sum()
        return (np.logaddexp(0, compute_logits()) - targets * compute_logits()).sum()

    assert np.diag(score_all(layers, users, movies)) == pytest.approx(
        compute_logits(), abs=1e-5
    )
    batch = np.arange(6)
    weights = {"user": users.copy(), "movie": movies.copy()}
    shard = Shard({"user_id": batch, "movie_id": batch, "target": targets}, weights, {})
    learner.learn_from(
        shard,
        batch,
        SimpleNamespace(layers=layers, gradients=gradients, step=lambda: None),
    )
    for name, layer in layers.items():
        assert gradients[name] == pytest.approx(
            numerical_gradient(compute_loss, layer), abs=1e-6
        )
    assert users - weights["user"] == pytest.approx(
        numerical_gradient(compute_loss, users), abs=1e-6
    )


def test_recurrent_gradients_match_finite_differences():
    learner = RecurrentLearner(embedding_size=3, units=4)
    rng = np.random.default_rng(0)
    layers, gradients = (
        learner.layout.views(rng.normal(0, 0.6, learner.layout.zeros().shape))
        for _ in range(2)
    )
    lengths = np.array([2, 5, 1, 5])
    inputs = rng.normal(size=(lengths.sum(), 3))
    grad_output = rng.normal(size=(4, 4))

    def compute_loss() -> float:
        return (learner.encode(layers, inputs, lengths)[0] * grad_output).sum()

    states, backpropagate = learner.encode(layers, inputs, lengths)
    assert states[0] == pytest.approx(
        learner.encode(layers, inputs[:2], lengths[:1])[0][0]
    )
    assert backpropagate(grad_output, gradients) == pytest.approx(
        numerical_gradient(compute_loss, inputs), abs=1e-6
    )
    for name, layer in layers.items():
        assert gradients[name] == pytest.approx(
            numerical_gradient(compute_loss, layer), abs=1e-6
        )


def test_training_stores_weights_once_and_cleans_up_intermediate_files(spark):
    ratings = materialize(
        make_df(spark, RATINGS_SCHEMA, low_rank_ratings()).filter("user_id > 0")
    )
    scratch_dir = Path(mounted_path(resolve_shared_dir(spark, "probe"))).parent
    existing_paths = set(scratch_dir.iterdir())
    weights = Trainer(
        ratings, [FactorLearner(255, 0.1, 3.0, seed=1)], group="user_id"
    ).fit(3)
    (weights_dir,) = set(scratch_dir.glob("weights-*")) - existing_paths
    assert folder_bytes(weights_dir) < 1.1 * (299 + 100) * 256 * 4
    assert [df.count() for df in weights.finish(user="user_id", movie="movie_id")] == [
        299,
        100,
    ]
    assert {
        path.name.partition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    } == {"table"}


def test_fallback_without_memory_mapping_produces_same_model(spark, monkeypatch):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    trainer = Trainer(
        ratings, [FactorLearner(3, 0.1, 3.0, seed=1, held_out_fold=1)], group="user_id"
    )
    mmap_weights = trainer.fit(2)
    metrics = mmap_weights.measures()[0]
    monkeypatch.setattr(training, "mounted_path", lambda uri: None)
    fallback_weights = trainer.fit(2)
    assert fallback_weights.measures()[0] == pytest.approx(metrics, rel=1e-12)
    assert rows_of(*fallback_weights.tables(movie="movie_id")) == rows_of(
        *mmap_weights.tables(movie="movie_id")
    )


def test_large_search_batches_models_without_changing_metrics(spark, monkeypatch):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    models_per_batch = []
    learners = [
        FactorLearner(factors, 0.05, 3.0, seed=1, held_out_fold=1)
        for factors in (2, 3, 4)
    ]
    unbatched_curves = Trainer(ratings, learners, group="user_id").learning_curves([2])
    original_measures = training.Weights.measures
    monkeypatch.setattr(training, "MAX_EXAMPLES_AT_ONCE", 2 * ratings.count())
    monkeypatch.setattr(
        training.Weights,
        "measures",
        lambda self: models_per_batch.append(len(self.state.learners))
        or original_measures(self),
    )
    batched_curves = Trainer(ratings, learners, group="user_id").learning_curves([2])
    assert models_per_batch == [2, 1]
    assert batched_curves == {
        run: pytest.approx(sums, rel=1e-12) for run, sums in unbatched_curves.items()
    }


def test_shard_updates_are_combined_map_side_within_memory_limit(spark, monkeypatch):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    update_counts = []
    trainer = Trainer(
        ratings,
        [FactorLearner(3, 0.1, 3.0, seed=1)],
        group="user_id",
        shard_examples=500,
    )
    original_per_group = training.Weights._per_group

    def record_update_count(weights, updates_df, *args):
        update_counts.append(
            updates_df.filter("`table` = 'movie'")
            .selectExpr("sum(length(ids)) / 8")
            .first()[0]
        )
        return original_per_group(weights, updates_df, *args)

    def fit_vectors() -> list[list[float]]:
        return [
            row[1]
            for df in trainer.fit(1).tables(user="user_id", movie="movie_id")
            for row in rows_of(df)
        ]

    monkeypatch.setattr(training.Weights, "_per_group", record_update_count)
    vectors_with_combine = fit_vectors()
    assert update_counts[0] <= 5900 + 12 * 100
    monkeypatch.setattr(training_tasks, "_CREW_BYTES", 0)
    assert np.allclose(vectors_with_combine, fit_vectors(), atol=1e-6)
    assert update_counts[1] > 5900 + 24 * 100
