SELECT staged.stock_code,
       staged.description AS staged_description,
       staged.unit_price AS staged_unit_price,
       staged.instances AS staged_instances,
       item.description AS stored_description,
       item.unit_price AS stored_unit_price,
       item.instances::BIGINT AS stored_instances,
       item.instances IS NOT NULL AS known
FROM stock_temp staged LEFT JOIN stock_info item USING (stock_code)
