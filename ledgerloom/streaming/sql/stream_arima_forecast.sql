-- The stream must end with the batch result.
-- uses: arima_fixed_order_forecast
SELECT * FROM arima_fixed_order_forecast
