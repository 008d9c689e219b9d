"""DataFrame operators that transform raw sales transactions into forecasts and reports."""
