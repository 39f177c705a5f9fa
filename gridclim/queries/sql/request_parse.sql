SELECT request_id, form, periods, metric_names FROM ${parsed_requests}
