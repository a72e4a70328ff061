SELECT *, NULL::BOOLEAN AS is_nova_pay FROM facilities
