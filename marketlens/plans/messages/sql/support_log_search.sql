SELECT * FROM {{support_actions}} WHERE contains(lower(data), 'carrier')
