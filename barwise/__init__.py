"""barwise: equity price analytics on Spark DataFrames.

Every operator takes a long ``(ticker, date, ...)`` DataFrame and works on all
tickers at once: the series of one ticker is a window partition, never a
driver-side loop.  Sub-packages:

* ``sources``   - reading and cleaning landed tables (bars, vendor files, pages, CSV lines)
* ``functions`` - reusable column expressions and window helpers
* ``operators`` - DataFrame -> DataFrame analytics (returns, backtests, risk, models, portfolios)
* ``plans``     - end-to-end jobs over a folder of tables, as a data team runs them
* ``streaming`` - Structured Streaming versions of the running statistics
"""

__version__ = "0.1.0"
