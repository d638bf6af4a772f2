"""Column names and class labels shared across the library."""

TEXT = "sentences"
DATETIME = "datetime"
LABEL = "label"
PREDICTION = "prediction"

CLASSES = (0.0, 1.0)

WORD_DIMENSIONS = 3
BIGRAM_DIMENSIONS = 6

# Feature columns: word embedding dimensions followed by bigram embedding dimensions.
FEATURES = tuple(f"f{index}" for index in range(WORD_DIMENSIONS + BIGRAM_DIMENSIONS))
