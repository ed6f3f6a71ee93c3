"""Production defaults shared by the corpus jobs and the pipeline."""

# Weights are assigned to sources round-robin. The budget is 150% of the corpus, at most two epochs.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# (holdout fold, number of folds). The holdout is excluded from training to measure accuracy.
TOXICITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (1, 3)

# The tokenizer file in $TOKENIZER_DIR, and the token id that ends each document in a sequence.
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")

PHRASES_PER_LANGUAGE = 2000

# Embeddings whose id is a multiple of these values are the search queries and anchors respectively.
QUERY_ID_MODULUS = 20
ANCHOR_ID_MODULUS = 100
