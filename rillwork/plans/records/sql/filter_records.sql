SELECT seq, record_key, name, int_field, double_field FROM {{decoded_models}} WHERE int_field > 10
