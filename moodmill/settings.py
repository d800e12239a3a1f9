"""Constants and defaults shared by all jobs."""

# The two sentiment labels, used as the default classes of a classifier.
NEGATIVE = 0
POSITIVE = 4
LABELS = (NEGATIVE, POSITIVE)

# Terms are hashed into 2**bits buckets. The upper limit bounds model size regardless of
# the amount of training text.
FEATURE_BITS = 18
MAX_FEATURE_BITS = 24

# Default batch sizes used in model keys. They are tags, not row counts.
CLASSIFIER_BATCH_SIZE = 10_000
CLUSTER_BATCH_SIZE = 5_000

# Maximum number of classes or clusters per model.
MAX_SLOTS = 256

# Additive smoothing for naive Bayes, L2 penalty for the linear SVM, and maximum step size for the
# passive-aggressive classifier.
NB_SMOOTHING = 1.0
SVM_PENALTY = 1e-4
PA_MAX_STEP_SIZE = 1.0

# Rows per shard, which a linear classifier trains on sequentially. Larger batches use more shards.
SHARD_ROWS = 4_000

N_CLUSTERS = 2

# Every pseudo-random choice derives from this seed and a row's id.
SEED = 42

# Margins and distances within this tolerance are treated as equal, so that floating-point
# summation order never affects a predicted label or cluster assignment.
TIE_TOLERANCE = 1e-9
