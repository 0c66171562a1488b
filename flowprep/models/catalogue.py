"""Model configurations used by the training jobs."""

from flowprep.models.attention import AttentionLearner
from flowprep.models.boosting import BoostedTrees
from flowprep.models.forests import DecisionTree, RandomForest
from flowprep.models.histograms import LeafRegularisation
from flowprep.models.network import Perceptron
from flowprep.models.svm import KernelSvm

# Binary classifiers (benign vs. attack) trained on standardised features.
DETECTORS = {
    "tree": DecisionTree(max_depth=15, min_leaf_rows=5),
    "forest": RandomForest(trees=120, max_depth=20, min_leaf_rows=2, min_split_rows=5),
    "svm": KernelSvm(cost=1.0),
    "boosted": BoostedTrees(
        "binary",
        iterations=150,
        max_depth=8,
        row_share=0.8,
        feature_share=0.8,
        penalty=LeafRegularisation(l2=1.0, l1=0.1),
    ),
}

# Multiclass attack-type classifiers trained on standardised features.
ATTACK_CLASSIFIERS = {
    "forest": RandomForest(trees=200, max_depth=25, min_leaf_rows=2, balanced=True),
    "boosted": BoostedTrees(
        "multiclass", iterations=250, max_depth=10, row_share=0.9, feature_share=0.9
    ),
    "neural": Perceptron(width=32, max_passes=100, patience=10),
}

# Attack-type classifier that exposes per-feature attention weights.
ATTENTION_MODEL = AttentionLearner(passes=30)

# Deployable models trained on cluster and principal-component features.
COMPONENT_MODELS = {
    "binary": BoostedTrees(
        "binary", iterations=250, max_depth=8, row_share=0.8, feature_share=0.8
    ),
    "multiclass": BoostedTrees(
        "multiclass", iterations=300, max_depth=10, row_share=0.8, feature_share=0.8
    ),
}

# Number of top features listed in each feature importance report.
TOP_DETECTOR_FEATURES = 15
TOP_ATTACK_FEATURES = 20
TOP_COMPONENTS = 15
