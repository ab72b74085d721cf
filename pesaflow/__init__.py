"""pesaflow: Spark jobs for mobile-money, banking and public-finance analytics.

Every operator is a function from DataFrames to a DataFrame, built only from
Spark's DataFrame, SQL, Structured Streaming and MLlib APIs, so Catalyst plans
the whole job and the work scales with the cluster.

Layout:
    sources    -- table readers with declared schemas, and sinks (marts, appends, upserts)
    functions  -- reusable column expressions (phones, ratios, JSON, geometry, HMAC)
    operators  -- domain operators (payments, transfers, banking, risk, geo, series, ml)
    streaming  -- Structured Streaming jobs over landed tables
    plans      -- one job per report: reads the tables under a folder and composes operators
"""

__version__ = "0.1.0"
