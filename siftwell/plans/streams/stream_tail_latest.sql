SELECT msg_partition, msg_offset, text AS value
FROM parsed_messages WHERE arrived_at >= TIMESTAMP '2020-11-01 00:00:00'
