"""Model families: training on Spark and computing margins from features."""
