-- The billing transactions whose day of service is in the calendar.
SELECT t.*, calendar_date AS sale_date, first_day_of_month AS sale_month
FROM billing_transactions t JOIN calendar_days ON calendar_date = date_of_service::DATE
