SELECT greatest((SELECT max(record_ts) FROM {{keyed_orders}}), (SELECT max(record_ts) FROM {{keyed_payments}}))
