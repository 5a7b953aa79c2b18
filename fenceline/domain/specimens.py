"""Features and task definition for the specimen classifier."""

from fenceline.model.task import Task

# Feature names as they appear in CSV headers, JSON keys and saved models.
FEATURES = (
    "mean radius",
    "mean texture",
    "mean density",
    "edge contrast",
    "edge roughness",
    "shape skew",
    "stain level",
    "core ratio",
    "cell count",
    "lens gain",
)

# Maps each feature to its column name in the specimen table and in query results.
FEATURE_COLUMNS = {feature: feature.replace(" ", "_") for feature in FEATURES}

SPECIMEN_TASK = Task(
    key="specimen_id",
    label="target",
    features=FEATURES,
    scaled=("mean radius", "mean texture"),
)
