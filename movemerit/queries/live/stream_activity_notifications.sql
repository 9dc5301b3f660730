SELECT activity_id, employee_id, message,
    strftime(start_date, '%Y-%m-%d %H:%M:%S') AS start_text,
    coalesce(business_unit, '') AS unit_text,
    json_object('blocks', json_array(
        {type: 'section', text: {type: 'mrkdwn', text: message}},
        {type: 'context', elements: [{
            type: 'mrkdwn',
            text: format('📅 {}  |  🏢 {}  |  ⚡ *MoveMerit*', start_text, unit_text)}]},
        {type: 'divider'}))::VARCHAR AS payload
FROM {{activity_messages}}
JOIN (SELECT DISTINCT activity_id, start_date FROM activities) USING (activity_id)
JOIN employees USING (employee_id)
