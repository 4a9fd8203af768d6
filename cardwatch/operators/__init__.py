"""DataFrame -> DataFrame building blocks: preparation, features, rules, rollups, reports."""
