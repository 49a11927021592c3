"""Trend, risk and market-wide analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import calendar, comovement, indicators, market, trends
from quotemill.plans import defaults
from quotemill.plans.inputs import read_bars, read_closes, read_profiles
from quotemill.sources.inputs import read_input


def calendar_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over 7 and 30 calendar days, for series with gaps."""
    return calendar.add_time_window_averages(read_closes(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars.

    Weeks start on Monday. Partial periods are included; ``bars`` is each period's daily bar count.
    """
    return calendar.resample(read_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a stock's short moving average crosses its long one."""
    return trends.find_crossovers(read_closes(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's consecutive closes into streaks above or below its long moving average."""
    return trends.find_streaks(read_closes(spark, data_dir))


def trend_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend signals against buy-and-hold.

    A signal holds the stock until the next bar only after a close above its moving average.
    Transaction costs and stock splits are ignored.
    """
    return trends.backtest_signals(read_closes(spark, data_dir))


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, span: int = 30
) -> DataFrame:
    """Compute each stock's rolling volatility and volatility-scaled return at every bar.

    ``return_score`` is the return divided by the previous bar's volatility.
    """
    return trends.compute_rolling_volatility(read_closes(spark, data_dir), span)


def technical_indicators(
    spark: SparkSession, data_dir: str, *, span: int = indicators.INDICATOR_PERIOD
) -> DataFrame:
    """Compute RSI, average true range and on-balance volume over each stock's full history.

    Returns one row per stock and date with a valid bar. The relative strength index (RSI) ranges
    from 0 (only losses) to 100 (only gains), and is 50 for a flat series.
    """
    return indicators.compute_wilder_indicators(read_bars(spark, data_dir), span)


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock's total return and maximum drawdown."""
    return trends.compute_performance(read_closes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily market breadth: advancers, decliners, median return and trend.

    ``advance_decline_line`` is the running total of advancers minus decliners from the first date.
    """
    return market.compute_breadth(read_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, excluding outlier returns."""
    return market.rank_top_movers(read_closes(spark, data_dir), places)


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the mean daily return of all stocks into an equal-weighted market index."""
    trading_days = read_input(spark, data_dir, "trading_days")
    return market.compute_equal_weight_index(read_closes(spark, data_dir), trading_days)


def stock_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = defaults.BENCHMARK
) -> DataFrame:
    """Compute each stock's beta against the benchmark.

    Stocks with fewer than 20 returns overlapping the benchmark's are excluded.
    """
    return market.compute_betas(read_closes(spark, data_dir), benchmark)


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns, per month and overall.

    Shows where the range check's threshold falls in the distribution. The relative rank error is
    at most 1/10,000.
    """
    return market.estimate_return_quantiles(read_closes(spark, data_dir))


def correlated_pairs_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.TABLE_DAY,
    threshold: float = comovement.MIN_CORRELATION,
    planes: int = comovement.NUM_HYPERPLANES,
) -> DataFrame:
    """Find stock pairs with highly correlated recent returns, using an approximate search.

    Stocks must have returns for all of the last 60 trading days. No pair below ``threshold`` is
    returned, and the false negative rate is at most 0.1%. Increase ``planes`` by one each time the
    stock count doubles beyond a million.
    """
    profiles = read_profiles(spark, data_dir, today)
    return comovement.find_correlated_pairs(profiles, threshold, planes=planes)


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.TABLE_DAY,
    threshold: float = comovement.MIN_CORRELATION,
) -> DataFrame:
    """Group highly correlated stocks, such as dual listings, into connected components.

    Each stock with returns for all of the last 60 trading days gets its component's minimum symbol
    and size. No correlated pair is missed, regardless of the number of stocks.
    """
    return comovement.find_correlated_groups(
        read_profiles(spark, data_dir, today), threshold
    )
