"""Data splitting, feature scaling, training, scoring and evaluation for a boosted-tree classifier."""
