"""Model presets, as MLlib parameters.

Boosting presets keep the original settings: rounds, leaves, minimum rows per leaf,
learning rate, row and column sampling. MLlib grows trees by depth, so a preset's leaf
budget becomes ``maxDepth = ceil(log2(leaves))``; column sampling is per split in MLlib
rather than per tree. Row sampling is applied only where the original also set a
bagging frequency (the importance preset).
"""

from __future__ import annotations

import math

# Boosting presets: rounds, leaves, min rows per leaf, learning rate, row sample, column sample.
BOOSTING_PRESETS = {
    "wrapper": dict(rounds=350, leaves=17, min_leaf_rows=29, rate=0.031188616474561084, row_sample=1.0,
                    col_sample=0.3774966956988639),
    "walk_forward": dict(rounds=100, leaves=17, min_leaf_rows=33, rate=0.09438604883209972, row_sample=1.0,
                         col_sample=0.49899338695396656),
    "holdout": dict(rounds=1400, leaves=8, min_leaf_rows=15, rate=0.12780655980520544, row_sample=1.0,
                    col_sample=1.0),
    "cross_entropy": dict(rounds=350, leaves=12, min_leaf_rows=42, rate=0.10343098206855576, row_sample=1.0,
                          col_sample=0.39175448075941094),
    "importance": dict(rounds=5, leaves=63, min_leaf_rows=10, rate=0.05, row_sample=0.8, col_sample=0.8),
    "defaults": dict(rounds=100, leaves=31, min_leaf_rows=20, rate=0.1, row_sample=1.0, col_sample=1.0),
}

# Depth-wise boosting defaults: 100 rounds, depth 6, learning rate 0.3.
DEPTHWISE = dict(rounds=100, depth=6, rate=0.3)

# Forests: entropy splits, 87.3% of the features per split, 150 trees (or 13 in the
# walk-forward job), depth capped at MLlib's maximum of 30.
FOREST = dict(trees=150, impurity="entropy", col_sample=0.8730950943488909, depth=30)
FOREST_WALK_FORWARD_TREES = 13

# Logistic regression: L2 penalty with C = 1, up to 10,000 iterations.
LOGISTIC = dict(C=1.0, max_iter=10_000)

# Fixed class weights for licit and illicit rows.
CLASS_WEIGHTS = (0.3, 0.7)


def boosting_params(preset: str) -> dict:
    p = BOOSTING_PRESETS[preset]
    return dict(maxIter=p["rounds"], maxDepth=max(1, math.ceil(math.log2(p["leaves"]))),
                minInstancesPerNode=p["min_leaf_rows"], stepSize=p["rate"],
                subsamplingRate=p["row_sample"], featureSubsetStrategy=str(p["col_sample"])
                if p["col_sample"] < 1.0 else "all")

# Trees of a forest whose settings are left at their defaults.
FOREST_DEFAULT_TREES = 100
