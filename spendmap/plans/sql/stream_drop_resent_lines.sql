SELECT line_no, received_at, line
FROM purchase_lines
QUALIFY (lag(received_at) OVER (PARTITION BY line ORDER BY received_at, line_no)
         >= received_at - INTERVAL 10 MINUTE) IS NOT TRUE
