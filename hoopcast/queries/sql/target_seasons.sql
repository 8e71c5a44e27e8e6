-- The seasons that features are wanted for.
-- uses: parsed_requests
SELECT unnest(range(2004, 2019))::INT AS target
UNION
SELECT season FROM parsed_requests WHERE is_valid
