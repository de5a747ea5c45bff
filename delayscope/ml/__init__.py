"""Model inputs, the keyed split and random-forest training on Spark MLlib."""
