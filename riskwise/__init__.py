"""riskwise: fraud, payment, growth and warehouse-maintenance analytics on Spark.

Every operator is a function from DataFrames to a DataFrame.  Jobs in
``riskwise.plans`` compose operators and write their results as tables;
``riskwise.streaming`` runs the continuous variants with Structured Streaming.
"""

__version__ = "0.1.0"
