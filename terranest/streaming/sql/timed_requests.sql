-- Each request once, with its time and its delay in microseconds.
SELECT DISTINCT request_id, app_id, epoch_us(coalesce(requested_at, received_at)) AS micros,
       epoch_us(received_at) - micros AS delay
FROM address_requests
