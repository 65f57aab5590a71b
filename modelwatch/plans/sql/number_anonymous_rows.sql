SELECT request_id, batch_id, customer_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY requested_at, request_id) - 1 AS row_id,
       if(customer_id IS NULL, 'row_id', 'customer_id') AS identified_by
FROM requests
