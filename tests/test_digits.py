import numpy as np
import pytest

from ridgeline.functions import convnet as CNN
from ridgeline.functions import linear as LIN
from ridgeline.plans import digits as D

from oracle import assert_same, duck

CASES = [
    ("load_digit_images", D.load_digit_images, D.LOAD_DIGIT_IMAGES_SQL, ["image_id"]),
    ("load_digit_vectors", D.load_digit_vectors, D.LOAD_DIGIT_VECTORS_SQL, ["image_id"]),
    ("class_balance", D.class_balance, D.CLASS_BALANCE_SQL, ["split", "label"]),
    ("duplicate_images_across_splits", D.duplicate_images_across_splits,
     D.DUPLICATE_IMAGES_ACROSS_SPLITS_SQL, ["test_id"]),
    ("score_snapshot_softmax", D.score_snapshot_softmax, D.SCORE_SNAPSHOT_SOFTMAX_SQL, ["image_id"]),
    ("holdout_loss_curve", D.holdout_loss_curve, D.HOLDOUT_LOSS_CURVE_SQL, ["snapshot_id"]),
    ("best_snapshot_per_run", D.best_snapshot_per_run, D.BEST_SNAPSHOT_PER_RUN_SQL, ["run_name"]),
    ("confusion_matrix_snapshot", D.confusion_matrix_snapshot, D.CONFUSION_MATRIX_SNAPSHOT_SQL,
     ["label", "prediction"]),
    ("softmax_gradient", D.softmax_gradient, D.SOFTMAX_GRADIENT_SQL, ["feature", "class"]),
    ("average_shard_gradients", D.average_shard_gradients, D.AVERAGE_SHARD_GRADIENTS_SQL,
     ["feature", "class"]),
    ("validate_lenet_params", D.validate_lenet_params, D.VALIDATE_LENET_PARAMS_SQL, ["param_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql, key):
    d = f"{data_root}/{scale}"
    assert_same(fn(spark, d), duck(d), sql, key, rel=1e-7, abs_tol=1e-12)


def test_softmax_literal_step():
    x = np.array([[1, 0], [0, 1], [1, 1], [2, 0]], dtype=float)
    y = np.array([0, 1, 2, 0])
    w = np.zeros((2, 3))
    b = np.zeros(3)

    def loss(w, b):
        z = x @ w + b
        logp, _ = LIN.log_softmax(z)
        return -logp[np.arange(4), y].mean()

    assert loss(w, b) == pytest.approx(np.log(3), abs=1e-9)
    # one synchronous step over two shards of two rows, rate 0.01
    z = x @ w + b
    p = np.exp(LIN.log_softmax(z)[0])
    p[np.arange(4), y] -= 1
    w1 = w - 0.01 * x.T @ p / 4
    b1 = b - 0.01 * p.mean(0)
    assert np.allclose(w1, np.array([[5, -4, -1], [-2, 1, 1]]) / 1200)
    assert np.allclose(b1, np.array([2, -1, -1]) / 1200)
    assert loss(w1, b1) == pytest.approx(1.094872542, abs=1e-9)


def test_huge_logit_gap_is_finite():
    z = np.array([[1000.0, 0.0, 0.0]])
    assert LIN.row_losses(z, np.array([1]))[0] == pytest.approx(1000.0)
    assert LIN.first_argmax(np.zeros((1, 10)))[0] == 0


def test_convnet_shapes_and_zero_weights():
    assert CNN.N_PARAMS == 30986
    theta = np.zeros(CNN.N_PARAMS)
    z = CNN.forward(theta, np.random.default_rng(0).random((3, 28, 28)))
    assert np.allclose(z, 0)
    g, loss = CNN.gradient_sum(theta, np.random.default_rng(0).random((3, 28, 28)), np.array([1, 2, 3]))
    assert loss / 3 == pytest.approx(np.log(10))


def test_convnet_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    theta = CNN.glorot_uniform(1) + rng.normal(0, 0.05, CNN.N_PARAMS)
    imgs = rng.random((2, 28, 28))
    labels = np.array([3, 7])
    g, _ = CNN.gradient_sum(theta, imgs, labels)
    eps = 1e-6
    for name_i, (name, _) in enumerate(CNN.LAYOUT):
        lo, hi = CNN.OFFSETS[name_i], CNN.OFFSETS[name_i + 1]
        for idx in rng.choice(np.arange(lo, hi), size=min(4, hi - lo), replace=False):
            tp = theta.copy()
            tp[idx] += eps
            tm = theta.copy()
            tm[idx] -= eps
            fp = LIN.row_losses(CNN.forward(tp, imgs), labels).sum()
            fm = LIN.row_losses(CNN.forward(tm, imgs), labels).sum()
            num = (fp - fm) / (2 * eps)
            assert g[idx] == pytest.approx(num, rel=1e-4, abs=1e-7), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_image_quarantine_report(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    assert_same(D.image_quarantine_report(spark, d), duck(d), D.IMAGE_QUARANTINE_REPORT_SQL, ["split", "reason"])
