"""Machine learning models. Features are built with DataFrames and models fitted with Spark MLlib, without sampling."""
