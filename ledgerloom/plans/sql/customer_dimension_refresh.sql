-- The differences between the rebuilt customer dimension and the earlier one.
-- uses: customer_dimension, rebuilt_customers
SELECT *, if(customer_id IN (SELECT customer_id FROM customer_dimension), 'updated', 'inserted') AS change_type
FROM (FROM rebuilt_customers EXCEPT FROM customer_dimension)
UNION ALL
SELECT *, 'deleted' FROM customer_dimension ANTI JOIN rebuilt_customers USING (customer_id)
