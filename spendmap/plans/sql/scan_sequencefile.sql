SELECT line FROM purchase_lines
